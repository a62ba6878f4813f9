WITH candidates AS (
    SELECT
        (received_at AT TIME ZONE 'UTC')::DATE AS batch_day, host, metric,
        arg_max({'ts': ts, 'seq': seq, 'value': value, 'state': state}, (ts, seq)) AS offered
    FROM {{finite_readings}}
    GROUP BY 1, 2, 3
), merged AS (
    SELECT *, max(offered) OVER w AS held, row_number() OVER w AS n
    FROM candidates
    WINDOW w AS (PARTITION BY host, metric ORDER BY batch_day)
)
SELECT
    batch_day, host, metric,
    CASE WHEN n = 1 THEN 'inserted' WHEN held.seq = offered.seq THEN 'updated' ELSE 'stale' END AS outcome,
    held.seq AS seq, held.ts AS ts, held.value AS value, held.state AS state
FROM merged
