WITH parsed AS (
    SELECT
        *,
        [regexp_extract(l, '[ \t](\d+\.\d+)[ \t\r\x00]?$', 1) FOR l IN lines] AS endings,
        100 - [e FOR e IN endings IF e <> ''][1]::DOUBLE AS usage_pct
    FROM {{split_captures}}
    WHERE source = 'mpstat'
)
SELECT
    seq, host, ts, usage_pct,
    CASE
        WHEN payload IS NULL THEN 'no payload' WHEN usage_pct IS NULL THEN 'no line ends in an idle percentage'
    END AS error
FROM parsed
