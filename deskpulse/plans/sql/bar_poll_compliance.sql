WITH configured AS (
    SELECT host, block_name AS metric, min(interval_s) AS interval_s
    FROM {{bar_blocks}} SEMI JOIN {{current_files}} USING (file_id)
    WHERE interval_s > 0
    GROUP BY ALL
), gaps AS (
    SELECT
        host, metric,
        epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY host, metric ORDER BY ts, seq) AS gap_us
    FROM (SELECT DISTINCT * FROM readings)
)
SELECT
    host, metric, interval_s, count(*) AS n_gaps, median(gap_us) / 1e6 AS median_gap_s,
    CASE
        WHEN median_gap_s < 0.75 * interval_s THEN 'too_often'
        WHEN median_gap_s > 1.25 * interval_s THEN 'too_seldom'
        ELSE 'ok'
    END AS finding
FROM configured JOIN gaps USING (host, metric)
WHERE gap_us IS NOT NULL
GROUP BY host, metric, interval_s
