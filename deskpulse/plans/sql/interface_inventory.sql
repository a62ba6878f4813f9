SELECT host, iface, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT seq) AS n_captures
FROM {{net_counters}}
WHERE iface <> ''
GROUP BY ALL
