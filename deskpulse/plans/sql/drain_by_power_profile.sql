WITH profiles AS (
    SELECT host, epoch_us(ts) AS since_us, arg_max(trimmed, seq) AS named
    FROM {{split_captures}}
    WHERE source = 'power_profile' AND trimmed IN ('performance', 'balanced', 'power-saver')
    GROUP BY ALL
)
SELECT
    coalesce(model, 'unknown') AS model, coalesce(named, 'unknown') AS profile,
    count(DISTINCT s.host) AS n_hosts,
    sum(us - earlier_us) / 3600e6 AS hours,
    sum(earlier_value - value) / hours AS drain_per_hour
FROM {{battery_steps}} s
ASOF LEFT JOIN profiles p ON p.host = s.host AND s.earlier_us >= p.since_us
LEFT JOIN hosts h ON h.host = s.host
WHERE unbroken AND us > earlier_us
GROUP BY 1, 2
