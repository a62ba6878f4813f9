WITH items AS (
    SELECT DISTINCT
        host, item, list_position(launcher_prefs, item) AS place,
        coalesce(list_contains(programs, item), false) AS installed
    FROM (SELECT *, unnest(launcher_prefs) AS item FROM hosts)
    WHERE item IS NOT NULL
)
SELECT host, item, (row_number() OVER w)::INT AS preference, installed AND sum(installed::INT) OVER w = 1 AS chosen
FROM items
WINDOW w AS (PARTITION BY host ORDER BY place)
