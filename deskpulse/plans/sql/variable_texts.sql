-- Per window-manager file, a map from each "$name" that leads into no cycle to its text in full.
WITH RECURSIVE definitions AS (
    SELECT file_id, m.name AS name, regexp_extract_all(arg_max(m.raw, line_no), '\$\w*|[^$]+') AS parts
    FROM (
        SELECT *, regexp_extract(line, '(?s)^set[ \t]+(\$\w+)[ \t]+(.+)$', ['name', 'raw']) AS m FROM {{joined_lines}}
    )
    WHERE m.name <> ''
    GROUP BY 1, 2
), mentions AS (
    SELECT file_id, name, unnest(parts) AS other FROM definitions
), reached AS (
    SELECT * FROM mentions
    UNION
    SELECT r.file_id, r.name, m.other FROM reached r JOIN mentions m ON m.file_id = r.file_id AND m.name = r.other
), circular AS (
    SELECT r.file_id, r.name
    FROM reached r JOIN reached c ON c.file_id = r.file_id AND c.name = r.other AND c.name = c.other
), sound AS (
    SELECT * FROM definitions ANTI JOIN circular USING (file_id, name)
), expanded AS (
    SELECT file_id, name, []::BIGINT[] AS place, name AS part FROM sound
    UNION ALL
    SELECT e.file_id, e.name, list_append(place, generate_subscripts(parts, 1)), unnest(parts)
    FROM expanded e JOIN sound s ON s.file_id = e.file_id AND s.name = e.part
), resolved AS (
    SELECT e.file_id, e.name, string_agg(part, '' ORDER BY place) AS text
    FROM expanded e ANTI JOIN sound s ON s.file_id = e.file_id AND s.name = e.part
    GROUP BY 1, 2
)
SELECT file_id, map_from_entries(list((name, text))) AS texts
FROM resolved
GROUP BY file_id
