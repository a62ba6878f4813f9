-- Each layout snapshot whose payload is a JSON object, once.
SELECT DISTINCT * FROM window_trees WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
