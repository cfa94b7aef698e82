WITH logged AS (
    SELECT site, snapshot, instance_name, regexp_replace(message, '[0-9]+', '#', 'g') AS template,
           sum(occurrences)::BIGINT AS occurrences
    FROM alert_summary GROUP BY ALL
)
SELECT l.*,
       CASE WHEN r.snapshot = l.snapshot THEN 'REVIEWED' WHEN r.snapshot < l.snapshot THEN 'CARRIED' ELSE 'NEW' END
           AS review_state,
       r.snapshot AS reviewed_snapshot, r.impact_level
FROM logged l LEFT JOIN rated_reviews r
  ON r.site = l.site AND r.sheet_name = upper(l.instance_name) AND r.snapshot <= l.snapshot
 AND r.impact_level IS NOT NULL AND regexp_replace(replace(r.message, '\n', chr(10)), '[0-9]+', '#', 'g') = l.template
QUALIFY 1 = row_number() OVER (
    PARTITION BY l.site, l.snapshot, l.instance_name, l.template ORDER BY r.snapshot DESC, r.row_no DESC)
