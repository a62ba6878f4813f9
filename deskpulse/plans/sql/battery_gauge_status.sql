SELECT
    seq, host, ts, pct, state,
    CASE WHEN pct < 0 OR pct > 80 THEN 5 WHEN pct = 0 THEN 1 ELSE (pct + 19) // 20 END AS band,
    error
FROM {{single_batteries}}
WHERE source = 'sysfs'
