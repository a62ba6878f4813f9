WITH linked AS (
    SELECT
        *,
        coalesce(critical AND lag(critical) OVER w AND us - lag(us) OVER w <= 600000000, false) AS continues,
        coalesce(lead(us) OVER w - us <= 600000000, false) AS followed
    FROM {{health_readings}}
    WINDOW w AS (PARTITION BY host, metric ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY host, metric ORDER BY ts, seq) AS run FROM linked
)
SELECT
    first(seq ORDER BY ts, seq) AS first_seq, host, metric, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) AS n_readings,
    if(metric = 'disk_free', min(value), max(value)) AS worst_value,
    last(followed ORDER BY ts, seq) AS recovered
FROM numbered
WHERE critical
GROUP BY host, metric, run
