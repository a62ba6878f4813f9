WITH routes AS (
    SELECT
        host, (received_at, seq) AS arrival,
        list_any_value([z[2][5] FOR z IN list_zip(lines, fields) IF starts_with(z[1], 'default via')]) AS iface
    FROM {{split_captures}}
    WHERE source = 'ip_route' AND iface IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY received_at, seq) = 1
), periods AS (
    SELECT host, arg_max(try_cast(value AS INT), (precedence, set_at, setting_id)) AS seconds
    FROM host_settings
    WHERE name = 'dt' AND regexp_full_match(value, '[0-9]+') AND try_cast(value AS INT) > 0
    GROUP BY host
), samples AS (
    SELECT n.*, received_at, coalesce(u.value, 'MB') AS unit, coalesce(p.seconds, 3) AS dt_s
    FROM {{net_counters}} n
    JOIN (SELECT DISTINCT seq, received_at FROM captures) USING (seq)
    LEFT JOIN routes r ON r.host = n.host
    LEFT JOIN periods p ON p.host = n.host
    LEFT JOIN {{winning_settings}} i ON i.host = n.host AND i.name = 'iface'
    LEFT JOIN {{winning_settings}} u ON u.host = n.host AND u.name = 'unit'
    WHERE error IS NULL AND n.iface = coalesce(i.value, CASE WHEN (received_at, seq) > r.arrival THEN r.iface END)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY line_no) = 1
), counted AS (
    SELECT
        *,
        floor(epoch(ts) / dt_s) AS period_no,
        pow(1024, strpos('KMGT', unit[1])) / if(unit[2] = 'b', 8, 1) AS size
    FROM samples
    WHERE regexp_full_match(unit, '[KMGT](B|Bytes?|b|bits?)')
    WINDOW earlier AS (PARTITION BY host ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(period_no > max(period_no) OVER earlier, true)
)
SELECT
    seq, host, ts, iface, unit, dt_s,
    (rx_bytes - lag(rx_bytes) OVER w) * 1e6 / ((epoch_us(ts) - lag(epoch_us(ts)) OVER w) * size) AS rx_rate,
    (tx_bytes - lag(tx_bytes) OVER w) * 1e6 / ((epoch_us(ts) - lag(epoch_us(ts)) OVER w) * size) AS tx_rate,
    printf('%.0f/%.0f %s/s', rx_rate, tx_rate, unit) AS full_text
FROM counted
WINDOW w AS (PARTITION BY host ORDER BY received_at, seq)
QUALIFY rx_rate >= 0 AND tx_rate >= 0
