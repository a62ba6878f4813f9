SELECT * FROM (
    SELECT seq, host, ts, 'cpu' AS metric, usage_pct AS value, NULL::VARCHAR AS state FROM {{cpu_usage}}
    UNION ALL SELECT seq, host, ts, 'memory', used_pct, NULL FROM {{memory_usage}} WHERE kind = 'mem'
    UNION ALL SELECT seq, host, ts, 'disk_free', free_pct, NULL FROM {{disk_usage}}
    UNION ALL SELECT seq, host, ts, 'temperature', celsius, NULL FROM {{sensor_temperature}}
    UNION ALL SELECT seq, host, ts, 'battery_pack', pct, state FROM {{battery_pack_status}}
)
WHERE value IS NOT NULL
