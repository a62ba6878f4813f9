WITH parsed AS (
    SELECT
        *,
        fields[list_position([contains(l, '/') FOR l IN lines], true)] AS f,
        CASE WHEN regexp_full_match(f[5], '\d+%') THEN try_cast(f[5][:-2] AS INT) END AS used_pct
    FROM {{split_captures}}
    WHERE source = 'df'
)
SELECT
    seq, host, ts, if(used_pct IS NULL, NULL, f[4]) AS available, used_pct, 100 - used_pct AS free_pct,
    CASE
        WHEN payload IS NULL THEN 'no payload' WHEN used_pct IS NULL THEN 'no file system with a use percentage'
    END AS error
FROM parsed
