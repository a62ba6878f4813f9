SELECT
    host, iface, day,
    sum(if(fell, 0, rx))::BIGINT AS rx_total, sum(if(fell, 0, tx))::BIGINT AS tx_total,
    count(*) AS n_pairs, count(*) FILTER (fell) AS n_resets
FROM {{counter_pairs}}
GROUP BY ALL
