SELECT path, site, snapshot, server, instance_name, row_no, cells[1] AS tablespace_name, wide[2] AS cur_mb,
       wide[3] AS max_mb, wide[4] AS total_used, wide[5] AS total_free, nums[-1] AS u_percent
FROM (SELECT *, CASE WHEN len(nums) >= 6 THEN nums END AS wide FROM spool_records) WHERE kind = 'tablespace'
