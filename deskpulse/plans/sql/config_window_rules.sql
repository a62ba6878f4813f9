WITH RECURSIVE scanned AS (
    SELECT
        file_id, line_no, host, 0 AS criterion_no, NULL::VARCHAR AS written,
        regexp_extract(trimmed, '^\w+') AS directive,
        ' ' || regexp_extract(trimmed, '\[(.*)', 1) AS rest
    FROM {{config_lines}}
    WHERE kind = 'wm' AND regexp_matches(trimmed, '^(assign|for_window)[ \t]+\[[A-Za-z_]')
    UNION ALL
    SELECT file_id, line_no, host, criterion_no + 1, m.written, directive, m.rest
    FROM (
        SELECT *, regexp_extract(rest, '^[ \t]+([A-Za-z_]+(?:="[^"]*"|=[^ \t"\]]+)?)(.*)', ['written', 'rest']) AS m
        FROM scanned
    )
    WHERE m.written <> ''
), closed AS (
    SELECT file_id, line_no, trim(rest[2:], E' \t\r\n') AS action FROM scanned WHERE rest LIKE ']_%'
)
SELECT
    file_id, line_no, criterion_no, host, directive,
    split_part(written, '=', 1) AS criterion,
    CASE WHEN contains(written, '=') THEN replace(written[strpos(written, '=') + 1:], '"', '') END AS pattern,
    action
FROM scanned JOIN closed USING (file_id, line_no)
WHERE criterion_no > 0
