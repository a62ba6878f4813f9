SELECT
    seq, host, iface, ts,
    rx / 1048576 / seconds AS rx_rate, tx / 1048576 / seconds AS tx_rate, rx_rate + tx_rate AS total_rate
FROM {{counter_pairs}}
WHERE seconds > 0 AND NOT fell
