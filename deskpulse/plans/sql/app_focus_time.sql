WITH focus AS (
    SELECT tree_id, coalesce(nullif(lower(window_class), ''), 'unknown') AS app
    FROM {{tree_nodes}}
    WHERE is_window AND focused
    QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY route DESC) = 1
), spans AS (
    SELECT *, epoch_us(lead(ts, 1, ts) OVER (PARTITION BY host ORDER BY ts, tree_id)) - epoch_us(ts) AS gap_us
    FROM {{valid_trees}}
)
SELECT
    (ts AT TIME ZONE 'UTC')::DATE AS day, app, count(*) AS n_snapshots, count(DISTINCT host) AS n_hosts,
    sum(least(gap_us, 300000000)) / 1e6 AS focus_s
FROM spans JOIN focus USING (tree_id)
GROUP BY 1, 2
