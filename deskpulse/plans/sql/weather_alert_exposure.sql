WITH firsts AS (
    SELECT site, host, CASE WHEN json_valid(payload) THEN payload -> '$.alerts[0]' END AS alert
    FROM captures JOIN hosts USING (host)
    WHERE source = 'weather_coords' AND site IS NOT NULL
), received AS (
    SELECT
        site, host, alert ->> 'event' AS alert_event,
        [
            CASE WHEN abs(x) < 253402300800 THEN to_timestamp(x) END
            FOR x IN [try_cast(j::VARCHAR AS DOUBLE) FOR j IN json_extract(alert, ['$.start', '$.end'])]
        ] AS times
    FROM firsts
), alerts AS (
    SELECT site, alert_event, times[1] AS alert_start, times[2] AS alert_end, list(DISTINCT host) AS informed
    FROM received
    WHERE alert_event IS NOT NULL AND list_count(times) = 2
    GROUP BY ALL
)
SELECT
    a.site, alert_event, alert_start, alert_end, len(informed) AS n_informed,
    count(DISTINCT host) AS n_active,
    count(DISTINCT host) FILTER (NOT list_contains(informed, host)) AS n_uninformed
FROM alerts a
LEFT JOIN (SELECT site, host, ts FROM readings JOIN hosts USING (host)) r
    ON r.site = a.site AND r.ts >= alert_start AND r.ts < alert_end
GROUP BY 1, 2, 3, 4, 5
