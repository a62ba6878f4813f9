WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY key_combo, action) AS n
    FROM {{effective_bindings}} SEMI JOIN {{current_files}} USING (file_id)
)
SELECT
    host, key_combo, action,
    first_value(action) OVER (PARTITION BY key_combo ORDER BY n DESC, action) AS usual_action,
    max(n) OVER (PARTITION BY key_combo) AS n_usual,
    count(*) OVER (PARTITION BY key_combo) AS n_hosts
FROM counted
QUALIFY action <> usual_action
