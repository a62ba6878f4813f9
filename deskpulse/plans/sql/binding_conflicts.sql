WITH moded AS (
    SELECT
        *,
        regexp_split_to_array(trimmed, '[ \t]+') AS words,
        last_value(
            CASE WHEN trimmed = '}' THEN 'default' WHEN trimmed LIKE 'mode "%" {' THEN trimmed[7:-4] END IGNORE NULLS
        ) OVER (PARTITION BY file_id ORDER BY line_no) AS named
    FROM {{config_lines}} SEMI JOIN {{current_files}} USING (file_id)
    WHERE kind = 'wm'
), bindings AS (
    SELECT *, [w FOR w IN words[2:] IF NOT starts_with(w, '--')][1] AS combination
    FROM moded
    WHERE words[1] = 'bindsym'
)
SELECT
    host, coalesce(named, 'default') AS mode_name,
    array_to_string(list_sort(string_split(lower(combination), '+')), '+') AS key_combo,
    file_id, count(*)::INT AS n_bindings, min(line_no) AS first_line, max(line_no) AS last_line
FROM bindings
WHERE combination IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
