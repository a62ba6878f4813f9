WITH heard AS (
    SELECT host, max(received_at) AS last_heard
    FROM (
        SELECT host, received_at FROM readings
        UNION ALL SELECT host, received_at FROM counters
        UNION ALL SELECT host, received_at FROM captures
    )
    GROUP BY host
), findings AS (
    SELECT
        coalesce(h.host, m.host) AS host,
        CASE
            WHEN h.host IS NULL THEN 'unlisted'
            WHEN m.host IS NULL THEN 'never_reported'
            WHEN last_heard < max(last_heard) OVER () - INTERVAL 24 HOURS THEN 'quiet'
        END AS finding,
        site, last_heard
    FROM hosts h FULL JOIN heard m ON h.host = m.host
)
SELECT * FROM findings WHERE finding IS NOT NULL
