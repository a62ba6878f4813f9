WITH polls AS (
    SELECT *, lag(ts) OVER (PARTITION BY host, metric ORDER BY ts, seq) AS gap_start
    FROM (SELECT DISTINCT * FROM readings)
    JOIN (
        VALUES ('cpu', 20), ('memory', 20), ('temperature', 30), ('battery', 30), ('battery_pack', 30),
            ('disk_free', 300)
    ) cadences (metric, cadence) USING (metric)
)
SELECT
    seq, host, metric, gap_start, ts AS gap_end,
    (epoch_us(ts) - epoch_us(gap_start)) // (cadence * 1000000) - 1 AS missed_polls
FROM polls
WHERE epoch_us(ts) - epoch_us(gap_start) > cadence * 3000000
