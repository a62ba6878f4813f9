SELECT r.*, g.value, g.severity, g.urgent
FROM (SELECT DISTINCT seq, host, ts, metric FROM readings) r
LEFT JOIN {{graded_readings}} g USING (seq)
