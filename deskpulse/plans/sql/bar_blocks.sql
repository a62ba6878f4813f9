WITH marked AS (
    SELECT
        *,
        starts_with(line, '[') AND ends_with(line, ']') AS opens,
        (sum(opens::INT) OVER (PARTITION BY file_id ORDER BY line_no))::INT AS block_no
    FROM {{config_lines}}
    WHERE kind = 'bar'
), properties AS (
    SELECT file_id, block_no, line_no, split_part(line, '=', 1) AS name, line[strpos(line, '=') + 1:] AS value
    FROM marked
    WHERE NOT opens AND contains(line, '=') AND NOT starts_with(line, '#')
), blocks AS (
    SELECT
        b.file_id, b.block_no, b.host, b.line[2:-2] AS block_name,
        arg_max(value, p.line_no) FILTER (name = 'command') AS command,
        arg_max(value, p.line_no) FILTER (name = 'label') AS label,
        arg_max(value, p.line_no) FILTER (name = 'instance') AS instance,
        arg_max(value, p.line_no) FILTER (name = 'interval') AS pace
    FROM marked b
    LEFT JOIN properties p ON p.file_id = b.file_id AND p.block_no IN (0, b.block_no)
    WHERE b.opens
    GROUP BY ALL
)
SELECT
    * EXCLUDE (pace),
    CASE WHEN regexp_full_match(pace, '[0-9]+') THEN try_cast(pace AS INT) END AS interval_s,
    pace IS NOT DISTINCT FROM 'persist' AS persistent
FROM blocks
