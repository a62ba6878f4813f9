-- The non-empty lines of each acpi capture as batteries. A malformed line has a null charge.
SELECT
    seq, host, ts, source, payload,
    [
        {
            'state': lower(m.state),
            'pct': try_cast(m.pct AS INT),
            'remaining_s': try_cast(regexp_extract(m.rest, '^(\d+):\d', 1) AS BIGINT) * 3600
                + try_cast(regexp_extract(m.rest, '^\d+:(\d+)', 1) AS BIGINT) * 60
        }
        FOR m IN [
            regexp_extract(l, '^Battery \d+: ([^,]+), (\d+)%(?:, (.*))?$', ['state', 'pct', 'rest'])
            FOR l IN lines IF l <> ''
        ]
    ] AS batteries,
    CASE
        WHEN payload IS NULL THEN 'no payload'
        WHEN len([b FOR b IN batteries IF b.pct IS NULL]) > 0 THEN 'a line doesn''t describe a battery'
    END AS error
FROM {{split_captures}}
WHERE source = 'acpi'
