SELECT host, metric, seq, ts, CASE WHEN isfinite(value) THEN value END AS value, state
FROM readings
QUALIFY row_number() OVER (PARTITION BY host, metric ORDER BY ts DESC, seq DESC) = 1
