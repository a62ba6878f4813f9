SELECT
    * EXCLUDE (error),
    CASE WHEN free_pct < 10 THEN 'critical' WHEN free_pct >= 10 THEN 'ok' END AS severity,
    error
FROM {{disk_usage}}
