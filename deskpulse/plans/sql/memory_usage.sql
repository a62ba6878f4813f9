WITH listed AS (
    SELECT
        seq, host, ts, payload,
        [
            {'key': f[1], 'kib': try_cast(f[2] AS BIGINT)::HUGEINT}
            FOR f IN fields IF regexp_full_match(f[2], '\d+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
        ] AS amounts,
        unnest(['mem', 'swap']) AS kind,
        unnest(['MemTotal:', 'SwapTotal:']) AS total_key,
        unnest([['MemFree:', 'Buffers:', 'Cached:'], ['SwapFree:']]) AS free_keys
    FROM {{split_captures}}
    WHERE source = 'meminfo'
), summed AS (
    SELECT
        *,
        [a.kib FOR a IN amounts IF a.key = total_key][-1] AS total,
        total - list_sum([coalesce([a.kib FOR a IN amounts IF a.key = k][-1], 0) FOR k IN free_keys]) AS used
    FROM listed
)
SELECT
    seq, host, ts, kind,
    total / 1048576 AS total_gib, used / 1048576 AS used_gib, (total - used) / 1048576 AS free_gib,
    if(total = 0, 0, 100 * used / total) AS used_pct,
    CASE WHEN payload IS NULL THEN 'no payload' WHEN total IS NULL THEN 'no total' END AS error
FROM summed
