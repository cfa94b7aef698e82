WITH steps AS (
    SELECT *, lag(snapshot) OVER (PARTITION BY site, db_name ORDER BY snapshot) AS prev_snapshot
    FROM (SELECT DISTINCT site, snapshot, db_name FROM db_objects) QUALIFY prev_snapshot IS NOT NULL
), earlier AS (
    SELECT steps.*, o.* EXCLUDE (site, snapshot, db_name)
    FROM steps JOIN db_objects o ON o.site = steps.site AND o.db_name = steps.db_name AND o.snapshot = prev_snapshot
), later AS (
    SELECT * FROM steps JOIN db_objects USING (site, snapshot, db_name)
)
SELECT * FROM (
    SELECT site, snapshot, db_name, object_id, prev_snapshot, coalesce(l.owner, e.owner) AS owner,
           coalesce(l.object_name, e.object_name) AS object_name,
           if(l.owner IS NULL, e.object_type, l.object_type) AS object_type,
           CASE WHEN e.owner IS NULL THEN 'CREATED' WHEN l.owner IS NULL THEN 'DROPPED'
                WHEN l.status = 'INVALID' AND e.status IS DISTINCT FROM 'INVALID' THEN 'INVALIDATED'
                WHEN e.status = 'INVALID' AND l.status IS DISTINCT FROM 'INVALID' THEN 'REPAIRED'
                WHEN coalesce(l.segment_bytes, 0) <> coalesce(e.segment_bytes, 0) THEN 'RESIZED' END AS change,
           coalesce(l.segment_bytes, 0) - coalesce(e.segment_bytes, 0) AS delta_bytes
    FROM earlier e FULL JOIN later l USING (site, snapshot, db_name, prev_snapshot, object_id)
) WHERE change IS NOT NULL
