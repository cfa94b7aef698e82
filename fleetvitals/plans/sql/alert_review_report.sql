WITH cleaned AS (
    SELECT site, snapshot, sheet_name, row_no, replace(message, '\n', chr(10)) AS message,
           replace(coalesce(impact, 'None'), '\n', chr(10)) AS impact, impact_level,
           replace(recommendation, '\n', chr(10)) AS recommendation, replace(ticket, '\n', chr(10)) AS ticket,
           concat_ws(',', CASE WHEN count(message) OVER sheet > 0 THEN 'message' END, 'impact',
                     CASE WHEN count(recommendation) OVER sheet > 0 THEN 'recommendation' END,
                     CASE WHEN count(ticket) OVER sheet > 0 THEN 'ticket' END) AS shown_columns
    FROM rated_reviews WINDOW sheet AS (PARTITION BY site, snapshot, sheet_name)
)
SELECT site, snapshot, instance_name, row_no, if(row_no IS NULL, '*No issues to report.*', message) AS message,
       impact, impact_level, recommendation, ticket, shown_columns
FROM (SELECT site, snapshot, instance_name, upper(instance_name) AS sheet_name FROM all_bundles JOIN topology
      USING (site))
LEFT JOIN cleaned USING (site, snapshot, sheet_name)
