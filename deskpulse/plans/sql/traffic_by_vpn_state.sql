WITH states AS (
    SELECT host, ts, arg_max(state, seq) AS state FROM {{vpn_status}} WHERE state IS NOT NULL GROUP BY ALL
)
SELECT
    p.host, if(s.ts >= p.ts - INTERVAL 900 SECONDS, state, 'unknown') AS vpn_state,
    count(*) AS n_pairs, sum(rx)::BIGINT AS rx_total, sum(tx)::BIGINT AS tx_total
FROM {{counter_pairs}} p
ASOF LEFT JOIN states s ON s.host = p.host AND p.ts >= s.ts
WHERE iface <> 'lo' AND NOT fell AND seconds <= 300
GROUP BY 1, 2
