WITH nodes AS MATERIALIZED {{tree_nodes}}
SELECT
    a.tree_id, a.path, a.node_type,
    count(*)::INT AS n_nodes,
    (count(*) FILTER (d.is_window))::INT AS n_windows,
    (count(*) FILTER (d.is_window AND d.fullscreen_mode <> 0))::INT AS n_fullscreen,
    coalesce(bool_or(d.focused), false) AS has_focus,
    max(len(d.route) - len(a.route))::INT AS height
FROM nodes a JOIN nodes d ON d.tree_id = a.tree_id AND starts_with(d.path, a.path || '/')
GROUP BY ALL
