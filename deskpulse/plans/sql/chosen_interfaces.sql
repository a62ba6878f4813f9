-- Each host's interface: its setting, else its first default route.
WITH routes AS (
    SELECT host, fields[list_position([starts_with(l, 'default via') FOR l IN lines], true)] AS route
    FROM {{split_captures}}
    WHERE source = 'ip_route' AND route IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY ts, seq) = 1
), offers AS (
    SELECT host, value AS iface, 'setting' AS chosen_by FROM {{winning_settings}} WHERE name = 'iface'
    UNION ALL
    SELECT host, route[5], 'route' FROM routes
)
SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY host ORDER BY chosen_by = 'route') = 1
