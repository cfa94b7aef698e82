WITH slots AS (
    SELECT site, snapshot,
           coalesce(min(path) FILTER (kind = 'findings'), min(path) FILTER (kind = 'findings_template')) AS path,
           unnest(['readme', 'summary', 'db_size', 'tablespace', 'control_file', 'rman_backup', 'data_guard',
                   'invalid_objects', 'log_switch', 'asm', 'fs_util', 'crs', 'lstnr', 'awr_1', 'awr_2']) AS section_key
    FROM bundle_catalog GROUP BY site, snapshot
)
SELECT *, content <> '*(No findings recorded)*' AS visible FROM (
    SELECT site, snapshot, section_key, coalesce(finding_type, 'note') AS finding_type,
           coalesce(content, if(path IS NULL, '*(Document not found)*', '*(No findings recorded)*')) AS content
    FROM slots LEFT JOIN findings_sections USING (path, section_key))
