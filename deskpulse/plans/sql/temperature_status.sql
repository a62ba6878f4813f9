WITH parsed AS (
    SELECT
        *,
        [regexp_extract(l, '^[ \t]+temp1_input:[ \t]+([-+]?\d+\.\d)', 1) FOR l IN lines] AS figures,
        [replace(f, '+', '') FOR f IN figures IF f <> ''][1] AS figure,
        figure::DOUBLE AS celsius
    FROM {{split_captures}}
    WHERE source = 'sensors'
)
SELECT
    seq, host, ts, celsius,
    1 + (celsius >= 45)::INT + (celsius >= 55)::INT + (celsius >= 65)::INT + (celsius >= 75)::INT AS band,
    CASE WHEN celsius >= 90 THEN 'critical' WHEN celsius >= 70 THEN 'warning' WHEN celsius < 70 THEN 'ok' END
        AS severity,
    celsius >= 90 AS urgent,
    figure || '°C' AS full_text,
    CASE WHEN payload IS NULL THEN 'no payload' WHEN celsius IS NULL THEN 'no temperature input' END AS error
FROM parsed
