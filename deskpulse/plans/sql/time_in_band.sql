WITH spans AS (
    SELECT
        host, day, us,
        1 + len([cut FOR cut IN [45, 55, 65, 75] IF value >= cut])::INT AS band,
        least(lead(us, 1, us) OVER (PARTITION BY host ORDER BY ts, seq), us + 90000000) AS until_us
    FROM {{finite_readings}}
    WHERE metric = 'temperature'
), parts AS (
    SELECT host, band, part AS day, least(until_us, epoch_us(part + 1)) - greatest(us, epoch_us(part)) AS held_us
    FROM (SELECT *, unnest([day, day + 1]) AS part FROM spans)
)
SELECT host, day, band, sum(held_us) / 1e6 AS held_s, held_s / sum(held_s) OVER (PARTITION BY host, day) AS share
FROM parts
WHERE held_us > 0
GROUP BY host, day, band
