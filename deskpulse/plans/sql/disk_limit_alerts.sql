WITH usable AS (
    SELECT host, set_at, setting_id, (precedence, set_at, setting_id) AS rank, try_cast(value AS DOUBLE) AS bound
    FROM host_settings
    WHERE name = 'disk_low' AND regexp_full_match(value, '[0-9]+(\.[0-9]+)?')
)
SELECT
    d.seq, d.host, d.ts, available, free_pct,
    coalesce(arg_max(bound, rank), 10) AS limit_pct,
    arg_max(u.setting_id, rank) AS setting_id,
    if(free_pct < limit_pct, 'critical', 'ok') AS severity
FROM {{disk_usage}} d
LEFT JOIN usable u ON u.host = d.host AND u.set_at <= d.ts
WHERE error IS NULL
GROUP BY d.seq, d.host, d.ts, available, free_pct
