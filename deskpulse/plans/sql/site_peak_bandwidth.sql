WITH moved AS (
    SELECT
        coalesce(site, 'unknown') AS site, day, (epoch_us(ts) - epoch_us(day)) // 300000000 AS slot,
        sum(rx + tx) / 131072 / 300 AS rate
    FROM {{counter_pairs}} LEFT JOIN hosts USING (host)
    WHERE iface <> 'lo' AND NOT fell AND seconds <= 300
    GROUP BY 1, 2, 3
), filled AS (
    SELECT site, day, slot, coalesce(rate, 0) AS rate
    FROM (SELECT *, unnest(range(288)) AS slot FROM (SELECT DISTINCT site, day FROM moved))
    LEFT JOIN moved USING (site, day, slot)
)
SELECT
    site, day, list(rate ORDER BY rate)[274] AS p95_rate, max(rate) AS peak_rate, avg(rate) AS mean_rate,
    to_timestamp(epoch(day) + 300 * first(slot ORDER BY rate DESC, slot)) AS peak_start
FROM filled
GROUP BY site, day
