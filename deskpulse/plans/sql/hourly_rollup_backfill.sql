SELECT
    host, metric, to_timestamp(floor(us / 3600e6) * 3600) AS hour_start,
    count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    arg_max(value, (ts, seq)) AS newest_value,
    count(DISTINCT (received_at AT TIME ZONE 'UTC')::DATE)::INT AS n_batches
FROM {{finite_readings}}
GROUP BY 1, 2, 3
