SELECT
    seq, host, ts, pct, state,
    1 + (pct >= 20)::INT + (pct >= 45)::INT + (pct >= 70)::INT + (pct >= 95)::INT AS band,
    CASE
        WHEN state <> 'discharging' OR pct >= 85 THEN 'ok'
        WHEN pct < 20 THEN 'critical' WHEN pct < 40 THEN 'high'
        WHEN pct < 60 THEN 'warning' WHEN pct < 85 THEN 'notice'
    END AS severity,
    state = 'discharging' AND pct < 5 AS urgent,
    error
FROM {{single_batteries}}
WHERE source = 'upower'
