WITH numbered AS (
    SELECT
        *,
        row_number() OVER w AS n,
        count(*) OVER (PARTITION BY host, source) AS n_all,
        trimmed IS DISTINCT FROM lag(trimmed) OVER w AS changed
    FROM {{split_captures}}
    WHERE source IN ('power_profile', 'layout', 'brightness') AND trimmed <> ''
    WINDOW w AS (PARTITION BY host, source ORDER BY ts, seq)
)
SELECT
    seq AS first_seq, host, source AS attribute, trimmed AS value, ts AS valid_from, lead(ts) OVER v AS valid_to,
    coalesce(lead(n) OVER v, n_all + 1) - n AS n_captures
FROM numbered
WHERE changed
WINDOW v AS (PARTITION BY host, source ORDER BY n)
