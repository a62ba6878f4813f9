WITH documents AS (
    SELECT DISTINCT
        seq, host, ts, source, payload, source = 'weather_city' AS by_city,
        CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM captures
    WHERE source IN ('weather_coords', 'weather_city')
), typed AS (
    SELECT
        *,
        [
            CASE WHEN json_type(j) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN j::DOUBLE END
            FOR j IN json_extract(doc, [
                '$.main.temp', '$.wind.speed', '$.wind.deg', '$.current.feels_like', '$.current.dt',
                '$.current.sunrise', '$.current.sunset', '$.alerts[0].start', '$.alerts[0].end'
            ])
        ] AS n,
        [CASE WHEN abs(x) < 253402300800 THEN to_timestamp(x) END FOR x IN n] AS t,
        n[if(by_city, 1, 4)] IS NOT NULL AS sound
    FROM documents
), shapes AS (
    SELECT seq, doc ->> '$.weather[0].main' AS condition, n[1] AS temp_c, n[2] AS wind_ms, n[3] AS wind_deg
    FROM typed
    WHERE sound AND by_city
    UNION ALL BY NAME
    SELECT
        seq, doc ->> '$.current.weather[0].main' AS condition,
        doc ->> '$.current.weather[0].description' AS description,
        n[4] AS feels_like_c, t[5] AS observed_at, t[6] AS sunrise, t[7] AS sunset,
        doc ->> '$.alerts[0].event' AS alert_event, t[8] AS alert_start, t[9] AS alert_end
    FROM typed
    WHERE sound AND NOT by_city
)
SELECT
    seq, host, ts, source, condition, description, temp_c, feels_like_c, observed_at, sunrise, sunset,
    wind_ms, wind_deg, alert_event, alert_start, alert_end,
    CASE
        WHEN payload IS NULL THEN 'no payload'
        WHEN NOT sound THEN 'not a JSON object with a ' || if(by_city, '', 'felt ') || 'temperature'
    END AS error
FROM typed LEFT JOIN shapes USING (seq)
