SELECT site, snapshot, db_name, unnest(disks, recursive := true) FROM db_captures
