WITH levelled AS (
    SELECT
        day, metric, host, value, critical,
        unnest(['model', 'site', 'fleet']) AS level,
        unnest([coalesce(h.site, 'unknown'), coalesce(h.site, 'unknown'), '*']) AS site,
        unnest([coalesce(h.model, 'unknown'), '*', '*']) AS model
    FROM {{health_readings}} LEFT JOIN hosts h USING (host)
)
SELECT
    day, metric, level, site, model,
    count(*) AS n_readings, count(DISTINCT host) AS n_hosts,
    count(DISTINCT host) FILTER (critical) AS n_critical_hosts,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM levelled
GROUP BY ALL
