-- The trimmed lines of every window-manager file, each together with those that its backslashes join to it.
WITH marked AS (
    SELECT
        *,
        if(ends_with(line, '\') AND lead(line) OVER w IS NOT NULL, line[:-2], line) AS part,
        CASE WHEN NOT ends_with(lag(line, 1, '') OVER w, '\') THEN line_no END AS opening
    FROM {{config_lines}}
    WHERE kind = 'wm'
    WINDOW w AS (PARTITION BY file_id ORDER BY line_no)
), numbered AS (
    SELECT file_id, host, part, line_no AS part_no, max(opening) OVER w AS first_no
    FROM marked
    WINDOW w AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT file_id, host, first_no AS line_no, trim(string_agg(part, '' ORDER BY part_no), E' \t\r\n') AS line
FROM numbered
GROUP BY file_id, host, first_no
