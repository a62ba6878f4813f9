WITH spread AS (
    SELECT coalesce(site, 'unknown') AS site, value, floor(us / 60e6) - unnest(range(5)) AS minute
    FROM {{timely_readings}} LEFT JOIN hosts USING (host)
    WHERE metric = 'cpu' AND isfinite(value)
)
SELECT
    site, to_timestamp(minute * 60) AS window_start, count(*) AS n_readings,
    count(*) FILTER (value >= 80) AS n_critical, avg(value) AS mean_pct, max(value) AS max_pct
FROM spread
GROUP BY site, minute
