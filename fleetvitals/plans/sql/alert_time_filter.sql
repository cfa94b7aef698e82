SELECT * FROM alert_blocks WHERE ts BETWEEN '2025-02-01 00:00:00' AND '2025-06-20 23:59:59'
