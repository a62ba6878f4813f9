WITH prepared AS (
    SELECT
        *,
        source = 'weather_city' AS by_city,
        trunc(coalesce(feels_like_c, temp_c)) + 11 AS bucket,
        [
            strftime(t AT TIME ZONE 'UTC', '%a_') || lpad(strftime(t AT TIME ZONE 'UTC', '%-H:%M'), 5, ' ')
            FOR t IN [alert_start, alert_end]
        ] AS times
    FROM {{weather_observations}}
)
SELECT
    seq, host, ts, source,
    CASE WHEN error IS NULL AND NOT by_city THEN coalesce(sunrise < observed_at AND observed_at < sunset, false) END
        AS is_day,
    CASE
        WHEN error IS NOT NULL THEN NULL
        WHEN condition IN ('Rain', 'Snow') OR condition = if(by_city, 'Clouds', 'Thunderstorm') THEN lower(condition)
        WHEN NOT by_city AND condition IN ('Clouds', 'Drizzle', 'Clear')
            THEN lower(condition) || if(is_day, '_day', '_night')
        ELSE 'other'
    END AS sky,
    wind_ms * 3.6 AS wind_kmh,
    string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ')[
        (floor(wind_deg % 360 / 22.5)::INT + 16) % 16 + 1
    ] AS compass,
    CASE WHEN bucket < -1 THEN -1 WHEN bucket > 47 THEN 47 ELSE bucket::INT END AS temp_bucket,
    alert_event || ' from ' || times[1] || ' to ' || times[2] AS alert_text,
    error
FROM prepared
