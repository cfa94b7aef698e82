SELECT site, snapshot, kind, count(*) AS n_files, sum(coalesce(n_bytes, 0))::BIGINT AS n_bytes,
       (sum(coalesce(n, 0)) FILTER (is_spool OR kind IN ('fs', 'awr')))::BIGINT AS n_rows,
       max(modified_at) AS last_modified
FROM file_texts LEFT JOIN parsed_row_counts USING (path) GROUP BY site, snapshot, kind
