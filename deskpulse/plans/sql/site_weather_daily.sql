WITH placed AS (
    SELECT coalesce(site, 'unknown') AS site, (ts AT TIME ZONE 'UTC')::DATE AS day, temp_c, wind_kmh, compass
    FROM {{weather_city_status}} LEFT JOIN hosts USING (host)
    WHERE error IS NULL
), counted AS (
    SELECT
        *,
        count(compass) OVER (PARTITION BY site, day, compass) AS n,
        strpos(' N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW ', ' ' || compass || ' ') AS clockwise
    FROM placed
)
SELECT
    site, day, count(*) AS n_captures, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
    max(wind_kmh) AS max_wind_kmh, first(compass ORDER BY n DESC, clockwise) AS prevailing
FROM counted
GROUP BY site, day
