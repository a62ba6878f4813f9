-- Each visible window with its place in its layout's ring and its four neighbours.
WITH windows AS (
    SELECT *, min(route) OVER (PARTITION BY tree_id, workspace) AS appeared
    FROM {{tree_nodes}}
    WHERE is_window AND NOT hidden
), rings AS (
    SELECT
        *,
        row_number() OVER overall AS place, list(window_id) OVER overall AS ring,
        row_number() OVER own AS own_place, list(window_id) OVER own AS own_ring
    FROM windows
    WINDOW
        overall AS (
            PARTITION BY tree_id ORDER BY appeared, route ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        ),
        own AS (
            PARTITION BY tree_id, workspace ORDER BY route ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        )
)
SELECT
    tree_id, host, ts, route, focused, place::INT AS position, workspace, window_id,
    own_ring[own_place % len(own_ring) + 1] AS next_window,
    own_ring[if(own_place = 1, -1, own_place - 1)] AS prev_window,
    ring[place % len(ring) + 1] AS next_overall,
    ring[if(place = 1, -1, place - 1)] AS prev_overall
FROM rings
