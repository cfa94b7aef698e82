SELECT site, snapshot, db_name, owner, object_type, count(*) AS n_invalid
FROM db_objects WHERE status = 'INVALID' GROUP BY ALL
