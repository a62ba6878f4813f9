-- The usable readings with their severity and urgency under the standard policies.
SELECT
    *,
    CASE
        WHEN metric = 'cpu' AND value >= 80 THEN 'critical'
        WHEN metric = 'cpu' AND value >= 50 THEN 'warning'
        WHEN metric = 'temperature' AND value >= 90 THEN 'critical'
        WHEN metric = 'temperature' AND value >= 70 THEN 'warning'
        WHEN metric = 'memory' AND value > 90 THEN 'critical'
        WHEN metric = 'memory' AND value > 80 THEN 'high'
        WHEN metric = 'memory' AND value > 70 THEN 'warning'
        WHEN metric IN ('disk_free', 'battery_pack') AND value < 10 THEN 'critical'
        WHEN metric = 'battery' AND state = 'discharging' AND value < 20 THEN 'critical'
        WHEN metric = 'battery' AND state = 'discharging' AND value < 40 THEN 'high'
        WHEN metric = 'battery' AND state = 'discharging' AND value < 60 THEN 'warning'
        WHEN metric = 'battery' AND state = 'discharging' AND value < 85 THEN 'notice'
        ELSE 'ok'
    END AS severity,
    severity = 'critical' AS critical,
    critical AND (metric IN ('cpu', 'temperature', 'battery_pack') OR metric = 'battery' AND value < 5) AS urgent
FROM {{finite_readings}}
