WITH instances AS (
    SELECT *, min(db_name) OVER (PARTITION BY site) AS first_db FROM all_bundles JOIN topology USING (site)
), expected AS (
    SELECT site, snapshot, server, NULL AS instance_name, kind
    FROM bundle_servers, unnest(['fs', 'listener', 'crs']) AS k(kind) WHERE kind <> 'crs' OR has_crs
    UNION ALL
    SELECT site, snapshot, server, instance_name, kind
    FROM instances, unnest(['alert', 'awr', 'physical_size', 'logical_size', 'tablespace', 'controlfile', 'backup',
                            'data_guard', 'invalid_objects', 'asm']) AS k(kind)
    WHERE CASE kind WHEN 'alert' THEN true WHEN 'awr' THEN NOT is_standby
                    WHEN 'asm' THEN runs_db_checks AND db_name = first_db ELSE runs_db_checks END
), found AS (
    SELECT c.*, CASE kind WHEN 'alert' THEN l.site IS NOT NULL ELSE n_bytes > 0 END AS has_content
    FROM bundle_catalog c
    LEFT JOIN (SELECT DISTINCT site, snapshot, instance_name FROM alert_lines) l USING (site, snapshot, instance_name)
    WHERE kind <> 'awr' OR path IN (SELECT path FROM pick_artifact)
)
SELECT e.*, path, CASE WHEN path IS NULL THEN 'MISSING' WHEN has_content THEN 'PRESENT' ELSE 'EMPTY' END AS status
FROM expected e LEFT JOIN found f
  ON e.site = f.site AND e.snapshot = f.snapshot AND e.server = f.server AND e.kind = f.kind
 AND e.instance_name IS NOT DISTINCT FROM f.instance_name
