WITH on_time AS (
    SELECT * FROM {{health_readings}}
    QUALIFY seq = arg_max(seq, (ts, seq)) OVER (PARTITION BY host, metric ORDER BY received_at, seq)
)
SELECT
    seq, host, metric, ts, value,
    lag(severity, 1, 'ok') OVER (PARTITION BY host, metric ORDER BY received_at, seq) AS old_severity,
    severity AS new_severity
FROM on_time
QUALIFY old_severity <> new_severity
