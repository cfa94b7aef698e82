SELECT site, db_name, job_id, first_value(snapshot) OVER listings AS first_snapshot, snapshot AS last_snapshot,
       start_time, end_time, output_device_type, input_type, status,
       status IS DISTINCT FROM first_value(status) OVER listings AS status_changed
FROM backup_jobs
WINDOW listings AS (PARTITION BY site, db_name, job_id ORDER BY snapshot)
QUALIFY lead(snapshot) OVER listings IS NULL
