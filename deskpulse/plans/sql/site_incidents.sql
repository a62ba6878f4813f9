WITH placed AS (
    SELECT site, host, critical, floor(us / 300e6)::BIGINT AS slot
    FROM {{health_readings}} JOIN hosts USING (host)
    WHERE site IS NOT NULL
), troubled AS (
    SELECT site, slot, count(DISTINCT host) FILTER (critical) AS n
    FROM placed
    GROUP BY site, slot
    HAVING n >= 2 AND 3 * n >= count(DISTINCT host)
), runs AS (
    SELECT *, slot - row_number() OVER (PARTITION BY site ORDER BY slot) AS run FROM troubled
)
SELECT
    site, to_timestamp(min(slot) * 300) AS started_at, to_timestamp(max(slot) * 300 + 300) AS ended_at,
    count(DISTINCT host) AS n_hosts, max(n) AS peak_hosts
FROM runs JOIN placed USING (site, slot)
WHERE critical
GROUP BY site, run
