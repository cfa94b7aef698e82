WITH tallies AS (
    SELECT site, snapshot, 'file ' || status AS item, 1 AS n FROM bundle_etl
    UNION ALL SELECT site, snapshot, 'event', n_rows FROM bundle_etl WHERE kind = 'alert'
    UNION ALL SELECT site, snapshot, 'verdict ' || status, 1 FROM executive_summary
    UNION ALL SELECT site, snapshot, 'finding', 1 FROM findings_report WHERE visible
    UNION ALL SELECT site, snapshot, 'high impact', 1 FROM alert_review_report WHERE impact_level = 'HIGH'
)
SELECT site, snapshot, prev_snapshot AS previous_snapshot,
       count(*) FILTER (item = 'file OK') AS files_ok,
       count(*) FILTER (item = 'file NO_DATA') AS files_no_data,
       count(*) FILTER (item = 'file MISSING') AS files_missing,
       coalesce(sum(n) FILTER (item = 'event'), 0)::BIGINT AS alert_events,
       count(*) FILTER (item = 'verdict ALERT') AS verdicts_alert,
       count(*) FILTER (item = 'verdict OK') AS verdicts_ok,
       count(*) FILTER (item = 'verdict NO_DATA') AS verdicts_no_data,
       count(*) FILTER (item = 'finding') AS findings_shown,
       count(*) FILTER (item = 'high impact') AS high_impact_rows
FROM all_bundles LEFT JOIN tallies USING (site, snapshot) WHERE age = 1 GROUP BY site, snapshot, prev_snapshot
