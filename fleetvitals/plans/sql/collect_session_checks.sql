WITH instances AS (
    SELECT site, snapshot, db_name, inst_id FROM db_sessions
    UNION SELECT site, snapshot, db_name, inst_id FROM instance_views
), listed AS (
    SELECT i.*, 'BLOCKING_1' AS listing FROM instances i JOIN blocking_sessions USING (site, snapshot, db_name)
    UNION ALL SELECT site, snapshot, db_name, inst_id, 'BLOCKING_2' FROM blocked_session_sql
    UNION ALL SELECT site, snapshot, db_name, inst_id, 'inactive_session' FROM inactive_sessions
    UNION ALL SELECT site, snapshot, db_name, inst_id, 'LONGOPS' FROM long_operations
    UNION ALL SELECT site, snapshot, db_name, inst_id, 'parameter' FROM parameter_listing
    UNION ALL SELECT site, snapshot, db_name, inst_id, 'session' FROM first_session_logon
)
SELECT site, snapshot, db_name, inst_id, listing, count(listed.listing) AS n_rows
FROM (SELECT *, unnest(['BLOCKING_1', 'BLOCKING_2', 'inactive_session', 'LONGOPS', 'parameter', 'session']) AS listing
      FROM instances)
LEFT JOIN listed USING (site, snapshot, db_name, inst_id, listing) GROUP BY ALL
