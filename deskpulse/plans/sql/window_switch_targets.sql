SELECT
    tree_id, host, ts, workspace, window_id AS focused_window,
    next_window, prev_window, next_overall, prev_overall
FROM {{switching_rings}}
WHERE focused
QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY route DESC) = 1
