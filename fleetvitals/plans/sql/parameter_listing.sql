SELECT site, snapshot, db_name, inst_id, param_name, param_type, param_value
FROM instance_views WHERE view_name = 'parameters'
