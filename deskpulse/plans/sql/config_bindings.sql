WITH modifiers AS (
    SELECT file_id, arg_min(line[10:], line_no) AS modifier
    FROM {{config_lines}}
    WHERE starts_with(line, 'set $mod ')
    GROUP BY file_id
), reworded AS (
    SELECT
        *,
        replace(regexp_replace(line, '-(-[A-Za-z0-9_]+)+', '', 'g'), '$mod', coalesce(modifier, '')) AS expanded,
        regexp_replace(regexp_replace(replace(expanded, 'Mod1', 'Alt'), 'exec ', ''), 'bindsym ', '') AS bare,
        trim(regexp_replace(bare, ' +', ' ', 'g'), E' \t\r\n') AS wording
    FROM {{config_lines}} LEFT JOIN modifiers USING (file_id)
    WHERE kind = 'wm' AND starts_with(line, 'bindsym')
)
SELECT
    file_id, line_no, host,
    split_part(wording, ' ', 1) AS key_combo,
    nullif(trim(wording[length(key_combo) + 1:], E' \t\r\n'), '') AS action
FROM reworded
