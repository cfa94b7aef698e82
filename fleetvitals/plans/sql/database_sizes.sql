SELECT * FROM (
    SELECT site, snapshot, db_name, sum(bytes) FILTER (NOT is_temp) / 2 ** 30 AS physical_gb
    FROM data_files GROUP BY ALL
) FULL JOIN (
    SELECT site, snapshot, db_name, sum(segment_bytes) / 2 ** 30 AS logical_gb FROM db_objects GROUP BY ALL
) USING (site, snapshot, db_name)
