-- The graded readings of the four health gauges.
SELECT * FROM {{graded_readings}} WHERE metric IN ('cpu', 'memory', 'temperature', 'disk_free')
