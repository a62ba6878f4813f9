WITH nearby AS (
    SELECT *, (us // 60000000 + unnest(range(-1, 17))) * 60000000 AS minute_us FROM {{health_readings}}
)
SELECT
    host, to_timestamp(minute_us // 1000000) AS minute_ts,
    arg_max(value, (ts, seq)) FILTER (metric = 'cpu') AS cpu,
    arg_max(value, (ts, seq)) FILTER (metric = 'memory') AS memory,
    arg_max(value, (ts, seq)) FILTER (metric = 'temperature') AS temperature,
    arg_max(value, (ts, seq)) FILTER (metric = 'disk_free') AS disk_free
FROM nearby
WHERE minute_us - us BETWEEN 0
    AND 1000000 * CASE metric WHEN 'temperature' THEN 90 WHEN 'disk_free' THEN 900 ELSE 60 END
GROUP BY host, minute_us
