WITH on_time AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM counters WHERE rx_bytes IS NOT NULL AND tx_bytes IS NOT NULL)
    QUALIFY seq = arg_max(seq, (ts, seq)) OVER (PARTITION BY host, iface ORDER BY received_at, seq)
), pairs AS (
    SELECT
        *,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER w) / 1e6 AS seconds,
        rx_bytes - lag(rx_bytes) OVER w AS rx,
        tx_bytes - lag(tx_bytes) OVER w AS tx
    FROM on_time
    WINDOW w AS (PARTITION BY host, iface ORDER BY received_at, seq)
)
SELECT
    seq, host, iface, ts,
    rx / 1048576 / seconds AS rx_rate, tx / 1048576 / seconds AS tx_rate, rx_rate + tx_rate AS total_rate
FROM pairs
WHERE seconds > 0 AND rx >= 0 AND tx >= 0
