SELECT w.host, path, window_id, line_no, directive, action
FROM {{tree_nodes}} w
JOIN {{config_window_rules}} r ON r.host = w.host
WHERE is_window AND NOT hidden
    AND file_id IN (SELECT file_id FROM {{current_files}})
    AND tree_id IN (SELECT arg_max(tree_id, (ts, tree_id)) FROM {{valid_trees}} GROUP BY host)
GROUP BY ALL
HAVING bool_and(
    criterion IN ('all', 'tiling')
    OR coalesce(
        try(regexp_matches(
            CASE criterion
                WHEN 'class' THEN window_class WHEN 'instance' THEN window_instance
                WHEN 'window_role' THEN window_role WHEN 'title' THEN name
            END,
            pattern
        )),
        false
    )
)
