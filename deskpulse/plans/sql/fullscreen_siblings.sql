SELECT
    tree_id, regexp_replace(path, '/\d+$', '') AS parent_path, parent_id,
    coalesce(bool_or(fullscreen_mode <> 0), false) AS any_fullscreen
FROM {{tree_nodes}}
WHERE path <> ''
GROUP BY 1, 2, 3
HAVING bool_or(focused)
