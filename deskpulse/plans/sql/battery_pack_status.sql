WITH packs AS (
    SELECT
        seq,
        len(batteries)::INT AS n_batteries,
        [b.pct FOR b IN batteries IF b.pct > 0] AS charged,
        CASE WHEN n_batteries = 0 THEN 100 WHEN len(charged) = 0 THEN 0 ELSE list_sum(charged) // len(charged) END::INT
            AS pct,
        batteries[1].state AS state,
        CASE WHEN state NOT IN ('full', 'unknown') THEN list_any_value([b.remaining_s FOR b IN batteries]) END
            AS remaining_s
    FROM {{acpi_lines}}
    WHERE error IS NULL
)
SELECT
    seq, host, ts, n_batteries, pct, state, remaining_s,
    if(pct >= 80, 9, pct // 10 + 1) AS band, pct < 10 AS urgent, error
FROM {{acpi_lines}} LEFT JOIN packs USING (seq)
