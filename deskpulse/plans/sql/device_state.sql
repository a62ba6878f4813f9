WITH attributes AS (
    SELECT seq, 'vpn' AS attribute, state AS value FROM {{vpn_status}}
    UNION ALL
    SELECT seq, unnest(['volume_pct', 'gain_db', 'muted']), unnest([volume_pct::VARCHAR, gain, muted::VARCHAR])
    FROM {{mixer_channels}}
    UNION ALL
    SELECT seq, source, trimmed FROM {{split_captures}} WHERE source IN ('brightness', 'power_profile', 'layout')
)
SELECT DISTINCT c.seq, coalesce(attribute, 'error') AS attribute, host, ts, value
FROM captures c
LEFT JOIN attributes a ON a.seq = c.seq AND a.value <> ''
WHERE source IN ('vpn', 'amixer', 'pactl', 'brightness', 'power_profile', 'layout')
