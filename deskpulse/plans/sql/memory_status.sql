SELECT
    seq, kind, host, ts, total_gib, used_gib, free_gib, used_pct,
    CASE
        WHEN used_pct > 90 THEN 'critical' WHEN used_pct > 80 THEN 'high'
        WHEN used_pct > 70 THEN 'warning' WHEN used_pct <= 70 THEN 'ok'
    END AS severity,
    round_even(used_pct, 0)::HUGEINT || '%' AS full_text,
    error
FROM {{memory_usage}}
