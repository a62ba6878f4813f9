-- Every line of every configuration file, as written and trimmed.
SELECT *, trim(line, E' \t\r\n') AS trimmed
FROM (
    SELECT file_id, host, kind, saved_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS lines FROM config_files)
)
