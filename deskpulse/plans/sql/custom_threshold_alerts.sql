WITH usable AS (
    SELECT host, name, set_at, (precedence, set_at, setting_id) AS rank, try_cast(value AS DOUBLE) AS bound
    FROM host_settings
    WHERE regexp_full_match(value, '[0-9]+(\.[0-9]+)?') AND NOT (name LIKE 'temp%' AND value = '0')
), bounded AS (
    SELECT
        r.seq, r.host, r.ts, r.metric, r.value,
        coalesce(
            arg_max(bound, rank) FILTER (name = if(metric = 'cpu', 'cpu_warn', 'temp_warn')),
            if(metric = 'cpu', 50, 70)
        ) AS warn_at,
        coalesce(
            arg_max(bound, rank) FILTER (name = if(metric = 'cpu', 'cpu_crit', 'temp_crit')),
            if(metric = 'cpu', 80, 90)
        ) AS crit_at
    FROM {{finite_readings}} r
    LEFT JOIN usable u ON u.host = r.host AND u.set_at <= r.ts
    WHERE metric IN ('cpu', 'temperature')
    GROUP BY r.seq, r.host, r.ts, r.metric, r.value
)
SELECT *, if(value >= crit_at, 'critical', 'warning') AS severity
FROM bounded
WHERE value >= crit_at OR value >= warn_at
