SELECT site, snapshot, db_name, g.name, g.state, g.type, g.total_mb, g.free_mb, g.required_mirror_free_mb AS req_free,
       g.usable_file_mb AS usable_file,
       round(10000 * (g.total_mb - g.free_mb) / nullif(g.total_mb, 0)) / 100 AS pct_used
FROM (SELECT site, snapshot, db_name, unnest(diskgroups) AS g FROM db_captures)
