SELECT
    first(seq ORDER BY ts, seq) AS first_seq, host, metric, min(ts) AS started_at, max(ts) AS ended_at,
    first(value ORDER BY ts, seq) AS start_pct, last(value ORDER BY ts, seq) AS end_pct,
    count(*) AS n_readings,
    (start_pct - end_pct) / ((max(us) - min(us)) / 3600e6) AS drain_per_hour
FROM (
    SELECT *, sum((NOT unbroken)::INT) OVER (PARTITION BY host, metric ORDER BY ts, seq) AS run
    FROM {{battery_steps}}
)
GROUP BY host, metric, run
HAVING max(us) - min(us) >= 300000000
