SELECT site, snapshot, server, instance_name, kind, path,
       count(*) OVER (PARTITION BY site, snapshot, server, instance_name, kind) AS n_candidates
FROM bundle_catalog JOIN bundle_files USING (path)
WHERE kind IN ('awr', 'log_switch')
QUALIFY 1 = row_number() OVER (
    PARTITION BY site, snapshot, server, instance_name, kind
    ORDER BY CASE kind
        WHEN 'awr' THEN try_cast(regexp_extract(file_name, '_([0-9]{1,18})\.html$', 1) AS BIGINT)
        ELSE epoch_us(modified_at) END DESC NULLS LAST, path DESC)
