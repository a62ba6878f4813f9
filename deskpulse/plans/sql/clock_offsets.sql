SELECT
    host, count(*) AS n_readings,
    median(epoch_us(ts) - epoch_us(received_at)) / 1e6 AS ahead_s,
    abs(ahead_s) > 60 AS "off"
FROM (SELECT DISTINCT * FROM readings)
GROUP BY host
