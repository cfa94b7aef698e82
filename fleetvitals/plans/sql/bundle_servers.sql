SELECT site, snapshot, server, bool_or(has_crs) AS has_crs FROM all_bundles JOIN topology USING (site) GROUP BY ALL
