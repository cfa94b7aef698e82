SELECT site, snapshot, db_name, unnest(controlfiles, recursive := true) FROM db_captures
