WITH on_time AS (
    SELECT *
    FROM {{metered_samples}} JOIN (SELECT DISTINCT seq, received_at FROM captures) USING (seq)
    QUALIFY seq = arg_max(seq, (ts, seq)) OVER (PARTITION BY host ORDER BY received_at, seq)
)
SELECT
    seq, host, ts, iface, unit,
    (rx_bytes - lag(rx_bytes) OVER w) / size / 3 AS rx_rate,
    (tx_bytes - lag(tx_bytes) OVER w) / size / 3 AS tx_rate,
    printf('%.0f/%.0f %s/s', rx_rate, tx_rate, unit) AS full_text
FROM on_time
WINDOW w AS (PARTITION BY host ORDER BY received_at, seq)
QUALIFY rx_rate >= 0 AND tx_rate >= 0 AND epoch_us(ts) - lag(epoch_us(ts)) OVER w BETWEEN 1 AND 60000000
