WITH placements AS (
    SELECT tree_id, window_id, workspace
    FROM {{tree_nodes}}
    WHERE is_window AND NOT hidden
    QUALIFY row_number() OVER (PARTITION BY tree_id, window_id ORDER BY route) = 1
), succession AS (
    SELECT tree_id, host, ts, lag(tree_id) OVER w AS earlier_id
    FROM {{valid_trees}}
    WINDOW w AS (PARTITION BY host ORDER BY ts, tree_id)
    QUALIFY lag(ts) OVER w >= ts - INTERVAL 1800 SECONDS
), earlier AS (
    SELECT s.tree_id, host, ts, window_id, workspace AS old_workspace, true AS was_open
    FROM succession s JOIN placements p ON p.tree_id = s.earlier_id
), later AS (
    SELECT tree_id, host, ts, window_id, workspace AS new_workspace, true AS is_open
    FROM succession JOIN placements USING (tree_id)
)
SELECT
    tree_id, window_id, host, ts,
    CASE WHEN was_open IS NULL THEN 'opened' WHEN is_open IS NULL THEN 'closed' ELSE 'moved' END AS change_type,
    old_workspace, new_workspace
FROM earlier FULL JOIN later USING (tree_id, host, ts, window_id)
WHERE change_type <> 'moved' OR old_workspace IS DISTINCT FROM new_workspace
