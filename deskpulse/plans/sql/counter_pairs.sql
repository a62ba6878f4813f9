-- Each complete counter sample that has a predecessor, with the differences to it.
SELECT
    *,
    (ts AT TIME ZONE 'UTC')::DATE AS day,
    lag(ts) OVER w AS previous_ts,
    (epoch_us(ts) - epoch_us(previous_ts)) / 1e6 AS seconds,
    rx_bytes - lag(rx_bytes) OVER w AS rx,
    tx_bytes - lag(tx_bytes) OVER w AS tx,
    rx < 0 OR tx < 0 AS fell
FROM (SELECT DISTINCT * FROM counters WHERE rx_bytes IS NOT NULL AND tx_bytes IS NOT NULL)
WINDOW w AS (PARTITION BY host, iface ORDER BY ts, seq)
QUALIFY previous_ts IS NOT NULL
