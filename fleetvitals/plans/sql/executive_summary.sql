WITH sized AS (
    SELECT site, snapshot, db_name,
           p.label || ' Physical Size vs Previous Month; ' || l.label || ' Logical Size vs Previous Month' AS message
    FROM size_growth p JOIN size_growth l USING (site, snapshot, db_name)
    WHERE p.measure = 'physical' AND l.measure = 'logical'
), entries AS (
    SELECT site, snapshot, section_no, entity, status, message FROM all_verdicts
    UNION ALL SELECT site, snapshot, 1, db_name, if(message IS NULL, 'NO_DATA', 'OK'), message FROM sized
    UNION ALL SELECT site, snapshot, 5, db_name, 'NOT_EVALUATED', NULL FROM bundle_databases
    UNION ALL SELECT site, snapshot, 8, server, 'NOT_EVALUATED', NULL FROM bundle_servers WHERE has_crs
    UNION ALL SELECT site, snapshot, 9, server, 'NOT_EVALUATED', NULL FROM bundle_servers
)
SELECT site, snapshot, section_no,
       ['DB SIZE', 'TABLESPACE', 'BACKUP', 'DATA GUARD', 'LOG SWITCH', 'ASM', 'FS', 'CRS',
       'LISTENER'][section_no] AS section,
       entity, status, message
FROM entries JOIN all_bundles USING (site, snapshot) WHERE age = 1
