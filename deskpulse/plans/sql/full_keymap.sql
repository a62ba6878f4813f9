WITH moded AS (
    SELECT
        *,
        regexp_split_to_array(line, '[ \t]+') AS words,
        last_value(
            CASE WHEN line = '}' THEN 'default' WHEN line LIKE 'mode "%" {' THEN line[7:-4] END IGNORE NULLS
        ) OVER (PARTITION BY file_id ORDER BY line_no) AS named
    FROM {{joined_lines}}
), bindings AS (
    SELECT *, 1 + list_position([starts_with(w, '--') FOR w IN words[2:]], false) AS place
    FROM moded
    WHERE words[1] IN ('bindsym', 'bindcode')
), resolved AS (
    SELECT
        *,
        [
            array_to_string([coalesce(texts[p], p) FOR p IN regexp_extract_all(written, '\$\w*|[^$]+')], '')
            FOR written IN [words[place], array_to_string(words[place + 1:], ' ')]
        ] AS parts
    FROM bindings LEFT JOIN {{variable_texts}} USING (file_id)
    WHERE place IS NOT NULL
)
SELECT
    file_id, line_no, host, coalesce(named, 'default') AS mode_name, words[1] AS directive,
    coalesce(array_to_string(words[2:place - 1], ' '), '') AS flags,
    array_to_string(list_sort(string_split(lower(parts[1]), '+')), '+') AS key_combo,
    nullif(parts[2], '') AS action
FROM resolved
