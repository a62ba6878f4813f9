SELECT
    seq, host, ts, usage_pct,
    CASE WHEN usage_pct >= 80 THEN 'critical' WHEN usage_pct >= 50 THEN 'warning' WHEN usage_pct < 50 THEN 'ok' END
        AS severity,
    usage_pct >= 80 AS urgent,
    printf('%02d%%', round_even(usage_pct, 0)::HUGEINT) AS full_text,
    error
FROM {{cpu_usage}}
