WITH alarms AS (
    SELECT
        *,
        coalesce(last_value(CASE WHEN severity <> 'warning' THEN critical END IGNORE NULLS) OVER w, false) AS damped
    FROM {{graded_readings}}
    WHERE metric IN ('cpu', 'temperature')
    WINDOW w AS (PARTITION BY host, metric ORDER BY ts, seq)
), edges AS (
    SELECT
        *,
        critical AND NOT lag(critical, 1, false) OVER v AS plain_raise,
        damped AND NOT lag(damped, 1, false) OVER v AS damped_raise
    FROM alarms
    WINDOW v AS (PARTITION BY host, metric ORDER BY ts, seq)
)
SELECT
    host, metric, count(*) AS n_readings,
    count(*) FILTER (plain_raise) AS plain_raises,
    count(*) FILTER (damped_raise) AS damped_raises,
    last(damped ORDER BY ts, seq) AS damped_on
FROM edges
GROUP BY host, metric
