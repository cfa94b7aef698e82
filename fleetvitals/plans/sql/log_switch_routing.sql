SELECT site, snapshot, db_name, coalesce(min(db_role), 'unknown') AS db_role
FROM db_captures LEFT JOIN topology USING (site, db_name) GROUP BY site, snapshot, db_name
