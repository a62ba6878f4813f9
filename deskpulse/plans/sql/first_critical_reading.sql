SELECT host, metric, seq, ts, value, state
FROM {{graded_readings}}
WHERE critical
QUALIFY row_number() OVER (PARTITION BY host, metric ORDER BY ts, seq) = 1
