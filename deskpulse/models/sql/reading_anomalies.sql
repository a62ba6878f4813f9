WITH centred AS (
    SELECT seq, host, ts, metric, value, median(value) OVER (PARTITION BY host, metric) AS median_value
    FROM {{finite_readings}}
    WHERE metric IN ('cpu', 'memory', 'temperature')
    QUALIFY count(*) OVER (PARTITION BY host, metric) >= 30
)
SELECT
    *,
    median(abs(value - median_value)) OVER (PARTITION BY host, metric) AS mad,
    (value - median_value) / greatest(1.4826 * mad, 1.4826) AS score
FROM centred
QUALIFY abs(score) > 5
