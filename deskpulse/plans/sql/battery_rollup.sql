SELECT * EXCLUDE (band, urgent) FROM {{battery_pack_status}}
UNION ALL
SELECT seq, host, ts, if(error IS NULL, 1, NULL), if(pct < 0, 0, pct), state, NULL, error
FROM {{single_batteries}}
