WITH cutoff AS (SELECT floor((epoch(max(received_at)) - 48 * 3600) / 86400) * 86400 AS second FROM readings)
SELECT DISTINCT seq, host, ts, metric, value, state, 1::BIGINT AS stands_for
FROM readings
WHERE ts >= (SELECT to_timestamp(second) FROM cutoff)
UNION ALL
SELECT seq, host, ts, metric, value, state, count(*) OVER (PARTITION BY host, metric, floor(us / 300e6))
FROM {{finite_readings}}
WHERE ts < (SELECT to_timestamp(second) FROM cutoff)
QUALIFY row_number() OVER (PARTITION BY host, metric, floor(us / 300e6) ORDER BY ts DESC, seq DESC) = 1
