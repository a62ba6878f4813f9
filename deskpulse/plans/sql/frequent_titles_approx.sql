SELECT name AS title, count(*) AS sightings
FROM {{tree_nodes}}
WHERE is_window AND NOT hidden AND name <> ''
GROUP BY name
QUALIFY 100 * sightings >= sum(sightings) OVER ()
