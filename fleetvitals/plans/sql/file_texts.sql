SELECT *, regexp_split_to_array(text, '\r\n|\r|\n') AS lines,
       kind IN ('physical_size', 'logical_size', 'tablespace', 'controlfile', 'backup', 'data_guard',
                'invalid_objects', 'asm') AS is_spool
FROM (SELECT c.*, modified_at, try(decode(content)) AS text FROM bundle_catalog c JOIN bundle_files USING (path))
