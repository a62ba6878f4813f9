-- Every tiled node of every valid layout. `route` holds its array positions; `hidden` marks pruned parts.
WITH RECURSIVE walk AS (
    SELECT
        tree_id, host, ts, []::BIGINT[] AS route, payload::JSON AS node, NULL::JSON AS parent,
        if((node ->> 'type') = 'workspace', node ->> 'name', 'root') AS workspace,
        coalesce((node ->> 'name') = '__i3' OR (node ->> 'type') = 'dockarea', false) AS hidden
    FROM {{valid_trees}}
    UNION ALL
    SELECT
        tree_id, host, ts, list_append(route, place - 1), child, parent_id,
        if((child ->> 'type') = 'workspace', child ->> 'name', workspace),
        coalesce(hidden OR (child ->> 'name') = '__i3' OR (child ->> 'type') = 'dockarea', false)
    FROM (
        SELECT * EXCLUDE (children), unnest(children) AS child, generate_subscripts(children, 1) AS place
        FROM (SELECT * EXCLUDE (node), node -> 'id' AS parent_id, node -> '$.nodes[*]' AS children FROM walk)
    )
    WHERE json_type(child) = 'OBJECT'
), typed AS (
    SELECT
        *,
        [
            CASE WHEN json_type(j) IN ('BIGINT', 'UBIGINT') THEN try_cast(j AS BIGINT) END
            FOR j IN list_append(json_extract(node, ['id', 'window', 'fullscreen_mode']), parent)
        ] AS numbers
    FROM walk
)
SELECT
    tree_id, host, ts, route, workspace, hidden,
    coalesce(array_to_string(['/' || step FOR step IN route], ''), '') AS path,
    numbers[1] AS node_id, numbers[4] AS parent_id, node ->> 'type' AS node_type, node ->> 'name' AS name,
    numbers[2] AS window_id,
    CASE WHEN json_type(node, 'focused') = 'BOOLEAN' THEN (node ->> 'focused') = 'true' END AS focused,
    try_cast(numbers[3] AS INT) AS fullscreen_mode,
    coalesce(json_array_length(node, 'nodes'), 0) = 0 AS is_leaf,
    is_leaf AND window_id IS NOT NULL AS is_window,
    node ->> '$.window_properties.class' AS window_class,
    node ->> '$.window_properties.instance' AS window_instance,
    node ->> '$.window_properties.window_role' AS window_role
FROM typed
