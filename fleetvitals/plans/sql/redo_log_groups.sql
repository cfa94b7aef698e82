SELECT site, snapshot, db_name, unnest(logs, recursive := true) FROM db_captures
