-- The usable readings of the polled metrics, each with the start of its polling interval.
SELECT *, to_timestamp(floor(us / 1e6 / width) * width) AS window_start
FROM {{finite_readings}}
JOIN (
    VALUES ('cpu', 20), ('memory', 20), ('temperature', 30), ('battery', 30), ('battery_pack', 30),
        ('disk_free', 300), ('volume', 1)
) widths (metric, width) USING (metric)
