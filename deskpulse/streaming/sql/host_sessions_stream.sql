WITH marked AS (
    SELECT *, coalesce(us - lag(us) OVER (PARTITION BY host ORDER BY ts, seq) >= 900000000, true) AS opens
    FROM {{timely_readings}}
)
SELECT host, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_readings
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY ts, seq) AS spell FROM marked)
GROUP BY host, spell
