-- Each capture once, with its payload's lines and each line's fields.
SELECT
    *,
    string_split(payload, chr(10)) AS lines,
    [[f FOR f IN string_split(replace(l, chr(9), ' '), ' ') IF f <> ''] FOR l IN lines] AS fields,
    trim(payload, E' \t\r\n') AS trimmed
FROM (SELECT DISTINCT * FROM captures)
