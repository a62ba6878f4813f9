-- The first channel of each mixer capture, with its gain as written.
WITH matched AS (
    SELECT
        *,
        regexp_extract(payload, '\[(\d+)%\](?: \[(-?\d+\.\d+)dB\])? \[(on|off)\]', ['pct', 'gain', 'switch']) AS m,
        try_cast(if(source = 'amixer', m['pct'], regexp_extract(payload, '(\d\d?\d?)%', 1)) AS INT) AS volume_pct
    FROM (SELECT DISTINCT * FROM captures WHERE source IN ('amixer', 'pactl'))
)
SELECT
    seq, host, ts, source, payload, volume_pct,
    CASE WHEN source = 'amixer' AND volume_pct IS NOT NULL THEN nullif(m.gain, '') END AS gain,
    CASE WHEN volume_pct IS NOT NULL THEN if(source = 'amixer', m.switch = 'off', contains(payload, 'Mute: yes')) END
        AS muted
FROM matched
