-- Charge and state from the two probes that describe one battery.
WITH upower AS (
    SELECT
        *,
        [f FOR f IN fields IF f[1] = 'percentage:'][1][2] AS charge,
        lower([f FOR f IN fields IF f[1] = 'state:'][1][2]) AS reported,
        [f FOR f IN fields IF starts_with(f[1], 'Adapter')][1][-1] AS adapter
    FROM {{split_captures}}
    WHERE source = 'upower'
), parsed AS (
    SELECT
        seq, host, ts, source, payload,
        CASE WHEN regexp_full_match(charge, '\d+%') THEN try_cast(charge[:-2] AS INT) END AS charge,
        CASE
            WHEN reported = 'unknown' AND adapter = 'on-line' THEN 'charging'
            WHEN reported = 'unknown' AND adapter = 'off-line' THEN 'discharging'
            ELSE reported
        END AS status
    FROM upower
    UNION ALL
    SELECT
        seq, host, ts, source, payload,
        try_cast(regexp_extract(lines[1], '^[ \t\r]*(-?\d+)[ \t\r]*$', 1) AS INT),
        nullif(lower(trim(lines[2], E' \t\r')), '')
    FROM {{split_captures}}
    WHERE source = 'sysfs'
)
SELECT
    seq, host, ts, source,
    if(status IS NULL, NULL, charge) AS pct,
    if(charge IS NULL, NULL, status) AS state,
    CASE WHEN payload IS NULL THEN 'no payload' WHEN pct IS NULL THEN 'no charge or no state' END AS error
FROM parsed
