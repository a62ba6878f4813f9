WITH deciding AS (
    SELECT tree_id, path, host, window_id, rule_id, workspace, action[8:] AS wanted_workspace
    FROM {{rule_matches}}
    WHERE NOT hidden AND starts_with(action, 'assign ')
        AND tree_id IN (SELECT arg_max(tree_id, (ts, tree_id)) FROM {{valid_trees}} GROUP BY host)
    QUALIFY row_number() OVER (PARTITION BY tree_id, path ORDER BY rule_id) = 1
)
SELECT * FROM deciding WHERE workspace IS DISTINCT FROM wanted_workspace
