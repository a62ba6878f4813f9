WITH pairs AS (
    SELECT
        *,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER w) / 1e6 AS seconds,
        rx_bytes - lag(rx_bytes) OVER w AS rx,
        tx_bytes - lag(tx_bytes) OVER w AS tx
    FROM {{metered_samples}}
    WINDOW w AS (PARTITION BY host ORDER BY ts, seq)
)
SELECT
    seq, host, ts, iface, unit, rx / size / seconds AS rx_rate, tx / size / seconds AS tx_rate,
    printf('%.0f/%.0f %s/s', rx_rate, tx_rate, unit) AS full_text
FROM pairs
WHERE seconds > 0 AND rx >= 0 AND tx >= 0
