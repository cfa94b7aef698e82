SELECT site, snapshot, db_name, job_id, strftime(start_time, '%d-%m-%Y %H:%M:%S') AS start_text,
       strftime(end_time, '%d-%m-%Y %H:%M:%S') AS end_text, output_device_type, input_type, status, time_taken_display,
       input_bytes_display, output_bytes_display, start_time >= collected_at - INTERVAL 72 HOUR AS within_3_days
FROM backup_jobs JOIN db_captures USING (site, snapshot, db_name)
WHERE start_time BETWEEN collected_at - INTERVAL 96 HOUR AND collected_at
