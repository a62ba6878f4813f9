WITH numbered AS (
    SELECT
        *,
        starts_with(state, 'connected') AS up,
        sum(up::INT) OVER (PARTITION BY host ORDER BY ts, seq) AS n_up
    FROM {{vpn_status}}
    WHERE state IS NOT NULL
)
SELECT
    first(d.seq ORDER BY d.ts, d.seq) AS first_seq, d.host, min(d.ts) AS started_at, min(u.ts) AS restored_at,
    count(*) AS n_captures, count(*) FILTER (d.state = 'error') AS n_errors
FROM numbered d
LEFT JOIN numbered u ON u.up AND u.host = d.host AND u.n_up = d.n_up + 1
WHERE NOT d.up AND d.n_up > 0
GROUP BY d.host, d.n_up
