SELECT
    seq, generate_subscripts(batteries, 1)::INT - 1 AS battery_no, host, ts, source,
    unnest(batteries, recursive := true), error
FROM {{acpi_lines}}
WHERE error IS NULL
UNION ALL
SELECT seq, -1, host, ts, source, NULL, NULL, NULL, error
FROM {{acpi_lines}}
WHERE error IS NOT NULL OR len(batteries) = 0
UNION ALL
SELECT seq, if(error IS NULL, 0, -1), host, ts, source, state, pct, NULL, error
FROM {{single_batteries}}
