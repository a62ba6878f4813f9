SELECT
    tree_id, path, len(route)::INT AS depth,
    (row_number() OVER (PARTITION BY tree_id ORDER BY route))::INT AS position,
    node_id, parent_id, node_type, name, window_id, focused, fullscreen_mode, workspace, is_leaf
FROM {{tree_nodes}}
WHERE NOT hidden
