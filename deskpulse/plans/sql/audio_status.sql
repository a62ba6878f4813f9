SELECT
    seq, host, ts, source, volume_pct, gain::DOUBLE AS gain_db, muted,
    CASE WHEN muted OR volume_pct = 0 THEN 1 WHEN volume_pct < 50 THEN 2 WHEN volume_pct >= 50 THEN 3 END AS band,
    if(muted, 'MUTE', volume_pct || '%') AS full_text,
    CASE WHEN payload IS NULL THEN 'no payload' WHEN volume_pct IS NULL THEN 'no channel with a volume' END AS error
FROM {{mixer_channels}}
