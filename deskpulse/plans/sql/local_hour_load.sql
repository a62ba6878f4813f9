-- DuckDB also lists abbreviations such as PST, which aren't IANA names.
WITH zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%'
        AND (length(name) <> 3 OR name IN ('CET', 'EET', 'EST', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'WET'))
), per_host AS (
    SELECT
        coalesce(site, 'unknown') AS site,
        isodow(timezone(coalesce(name, 'UTC'), ts))::INT AS weekday,
        hour(timezone(coalesce(name, 'UTC'), ts))::INT AS local_hour,
        host, count(*) AS n, avg(value) AS mean
    FROM {{finite_readings}}
    LEFT JOIN hosts USING (host)
    LEFT JOIN zones ON name = time_zone
    WHERE metric = 'cpu'
    GROUP BY 1, 2, 3, 4
)
SELECT site, weekday, local_hour, sum(n)::BIGINT AS n_readings, count(*) AS n_hosts, avg(mean) AS mean_pct
FROM per_host
GROUP BY ALL
