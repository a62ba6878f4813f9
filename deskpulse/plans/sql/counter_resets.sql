SELECT
    seq, host, iface, ts,
    CASE WHEN tx >= 0 THEN 'rx' WHEN rx >= 0 THEN 'tx' ELSE 'both' END AS fallen,
    previous_ts,
    (row_number() OVER v)::INT AS reset_no,
    (epoch_us(ts) - lag(epoch_us(ts)) OVER v) / 1e6 AS since_reset_s
FROM {{counter_pairs}}
WHERE fell
WINDOW v AS (PARTITION BY host, iface ORDER BY ts, seq)
