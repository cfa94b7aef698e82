SELECT site, snapshot, db_name, list_max(snap_ids) - 1 AS begin_snap, list_max(snap_ids) AS end_snap FROM db_captures
