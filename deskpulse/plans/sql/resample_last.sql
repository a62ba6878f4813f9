SELECT host, metric, window_start, seq, value
FROM {{polling_windows}}
QUALIFY row_number() OVER (PARTITION BY host, metric, window_start ORDER BY ts DESC, seq DESC) = 1
