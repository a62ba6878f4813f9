WITH RECURSIVE presses AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY ts, seq) AS n
    FROM (SELECT DISTINCT * FROM key_presses)
    WHERE action IN ('volume_up', 'volume_down', 'volume_mute', 'brightness_up', 'brightness_down')
), levels AS (
    SELECT DISTINCT host, 0::BIGINT AS n, 50 AS volume, false AS muted, 50 AS brightness FROM presses
    UNION ALL
    SELECT
        p.host, p.n,
        CASE action
            WHEN 'volume_up' THEN least(volume + 1, 100) WHEN 'volume_down' THEN greatest(volume - 1, 0) ELSE volume
        END,
        CASE action WHEN 'volume_up' THEN false WHEN 'volume_mute' THEN NOT muted ELSE muted END,
        CASE action
            WHEN 'brightness_up' THEN least(brightness + 10, 100)
            WHEN 'brightness_down' THEN greatest(brightness - 10, 0)
            ELSE brightness
        END
    FROM levels l JOIN presses p ON p.host = l.host AND p.n = l.n + 1
)
SELECT seq, host, ts, action, volume, muted, brightness FROM presses JOIN levels USING (host, n)
