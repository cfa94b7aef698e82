WITH settings AS (
    SELECT site, snapshot, db_name, inst_id, param_name, max(param_value) AS setting
    FROM parameter_listing WHERE param_name IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(snapshot) OVER (PARTITION BY site, db_name, inst_id ORDER BY snapshot) AS prev_snapshot
    FROM (SELECT DISTINCT site, snapshot, db_name, inst_id FROM settings) QUALIFY prev_snapshot IS NOT NULL
), earlier AS (
    SELECT steps.*, param_name, setting AS old_value, true AS was_set
    FROM steps JOIN settings s USING (site, db_name, inst_id) WHERE s.snapshot = prev_snapshot
), later AS (
    SELECT steps.*, param_name, setting AS new_value, true AS is_set
    FROM steps JOIN settings USING (site, snapshot, db_name, inst_id)
)
SELECT site, snapshot, db_name, inst_id, param_name, prev_snapshot,
       CASE WHEN was_set IS NULL THEN 'ADDED' WHEN is_set IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       old_value, new_value
FROM earlier FULL JOIN later USING (site, snapshot, db_name, inst_id, prev_snapshot, param_name)
WHERE was_set IS DISTINCT FROM is_set OR old_value IS DISTINCT FROM new_value
