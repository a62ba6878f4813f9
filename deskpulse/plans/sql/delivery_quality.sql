WITH arrivals AS (
    SELECT
        *,
        (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag_s,
        max(ts) OVER (
            PARTITION BY host, metric ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS furthest
    FROM (SELECT *, count(*) - 1 AS surplus FROM readings GROUP BY ALL)
)
SELECT
    (received_at AT TIME ZONE 'UTC')::DATE AS day, metric,
    count(*) AS n_readings, sum(surplus)::BIGINT AS n_copies,
    count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS n_missing,
    count(*) FILTER (lag_s > 600) AS n_late, count(*) FILTER (lag_s < 0) AS n_ahead,
    count(*) FILTER (furthest > ts) AS n_out_of_order, max(lag_s) AS max_lag_s
FROM arrivals
GROUP BY 1, 2
