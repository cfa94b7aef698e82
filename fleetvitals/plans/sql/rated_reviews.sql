SELECT *, CASE WHEN contains(upper(impact), 'HIGH') THEN 'HIGH' WHEN contains(upper(impact), 'MEDIUM') THEN 'MEDIUM'
               WHEN contains(upper(impact), 'LOW') THEN 'LOW' END AS impact_level
FROM alert_reviews
