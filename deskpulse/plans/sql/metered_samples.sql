-- Each capture's first sound line for its host's interface, with the host's unit and that unit's bytes.
WITH samples AS (
    SELECT n.*, coalesce(u.value, 'MB') AS unit
    FROM {{net_counters}} n
    JOIN {{chosen_interfaces}} USING (host, iface)
    LEFT JOIN {{winning_settings}} u ON u.host = n.host AND u.name = 'unit'
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY line_no) = 1
)
SELECT *, pow(1024, strpos('KMGT', unit[1])) / if(unit[2] = 'b', 8, 1) AS size
FROM samples
WHERE regexp_full_match(unit, '[KMGT](B|Bytes?|b|bits?)')
