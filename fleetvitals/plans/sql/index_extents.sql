SELECT site, snapshot, db_name, object_id, object_name AS index_name, table_name, initial_extent, min_extents,
       max_extents
FROM db_objects WHERE object_type = 'INDEX'
