SELECT DISTINCT site, snapshot, prev_snapshot, db_name FROM all_bundles JOIN topology USING (site)
