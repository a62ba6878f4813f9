WITH cleaned AS (
    SELECT DISTINCT seq, host, ts, string_split(replace(payload, E'\r-\r  \r', ''), chr(10)) AS lines
    FROM captures
    WHERE source = 'vpn'
)
SELECT
    seq, host, ts,
    CASE
        WHEN lines IS NULL THEN NULL
        WHEN lines[1] = 'Status: Connected' THEN 'connected'
        WHEN starts_with(lines[1], 'A new version')
            THEN if(lines[2] = 'Status: Connected', 'connected_update_pending', 'disconnected')
        WHEN contains(lines[1], '/') OR contains(lines[1], chr(92)) THEN 'error'
        ELSE 'disconnected'
    END AS state
FROM cleaned
