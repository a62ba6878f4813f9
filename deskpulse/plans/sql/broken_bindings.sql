WITH RECURSIVE bindings AS (
    SELECT
        *,
        CASE WHEN starts_with(action, 'mode ') THEN replace(action[6:], '"', '') END AS target,
        regexp_extract_all(action, '[^ \t]+') AS words,
        string_split([w FOR w IN words IF w <> 'exec' AND NOT starts_with(w, '--')][1], '/')[-1] AS command,
        [CASE k WHEN 'mod1' THEN 'alt' WHEN 'mod4' THEN 'super' ELSE k END FOR k IN string_split(key_combo, '+')]
            AS pressed
    FROM {{full_keymap}} SEMI JOIN {{current_files}} USING (file_id)
), reachable AS (
    SELECT file_id, 'default' AS mode_name FROM bindings
    UNION
    SELECT file_id, target FROM reachable JOIN bindings USING (file_id, mode_name)
), shortcuts AS (
    SELECT host, list_sort(list_distinct(string_split(lower(words[2]), '+'))) AS pressed
    FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS words FROM {{config_lines}} WHERE kind = 'terminal')
    SEMI JOIN {{current_files}} USING (file_id)
    WHERE words[1] = 'map' AND len(words) > 1
), problems AS (
    SELECT *, 'no_action' AS problem FROM bindings WHERE action IS NULL
    UNION ALL
    SELECT *, 'unresolved_key' FROM bindings WHERE contains(key_combo, '$')
    UNION ALL
    SELECT b.*, 'missing_program'
    FROM bindings b JOIN hosts USING (host)
    WHERE words[1] = 'exec' AND NOT list_contains(programs, command)
    UNION ALL
    SELECT b.*, 'unknown_mode'
    FROM bindings b ANTI JOIN bindings o ON o.file_id = b.file_id AND o.mode_name = b.target
    WHERE b.target <> 'default'
    UNION ALL
    SELECT *, 'unreachable' FROM bindings ANTI JOIN reachable USING (file_id, mode_name)
    UNION ALL
    SELECT b.*, 'shadows_terminal'
    FROM bindings b SEMI JOIN shortcuts s ON s.host = b.host AND s.pressed = list_sort(list_distinct(b.pressed))
    WHERE mode_name = 'default' AND directive = 'bindsym'
)
SELECT file_id, line_no, problem, host, key_combo
FROM problems
