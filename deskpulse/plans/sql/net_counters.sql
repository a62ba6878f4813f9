WITH numbered AS (
    SELECT seq, host, ts, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM {{split_captures}}
    WHERE source = 'net_dev'
), parsed AS (
    SELECT
        *,
        regexp_extract_all(line[strpos(line, ':') + 1:], '[^ \t]+') AS f,
        len([x FOR x IN f[1:9] IF regexp_full_match(x, '\d+')]) = 9
            AND try_cast(f[1] AS BIGINT) IS NOT NULL AND try_cast(f[9] AS BIGINT) IS NOT NULL AS sound
    FROM numbered
    WHERE contains(line, ':')
)
SELECT
    seq, line_no, host, ts, trim(split_part(line, ':', 1), E' \t\r\n') AS iface,
    CASE WHEN sound THEN f[1]::BIGINT END AS rx_bytes, CASE WHEN sound THEN f[9]::BIGINT END AS tx_bytes,
    CASE WHEN NOT sound THEN 'no nine counters after a colon' END AS error
FROM parsed
UNION ALL
SELECT DISTINCT seq, 0, host, ts, NULL, NULL, NULL, if(payload IS NULL, 'no payload', 'no nine counters after a colon')
FROM captures
WHERE source = 'net_dev' AND NOT coalesce(contains(payload, ':'), false)
