SELECT site, snapshot, instance_name, block_no, ts_text, ts, message
FROM timed_blocks WHERE is_notable AND ts BETWEEN '2025-02-01 00:00:00' AND '2025-06-20 23:59:59'
