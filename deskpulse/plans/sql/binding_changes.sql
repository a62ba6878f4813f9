WITH succession AS (
    SELECT file_id, host, saved_at, lag(file_id) OVER (PARTITION BY host ORDER BY saved_at, file_id) AS earlier_id
    FROM config_files
    WHERE kind = 'wm' AND text IS NOT NULL
), compared AS (
    SELECT
        s.file_id, key_combo, s.host, saved_at,
        max(action) FILTER (b.file_id = s.earlier_id) AS old_action,
        max(action) FILTER (b.file_id = s.file_id) AS new_action
    FROM succession s JOIN {{effective_bindings}} b ON b.host = s.host
    WHERE earlier_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    file_id, key_combo, host, saved_at,
    CASE WHEN old_action IS NULL THEN 'added' WHEN new_action IS NULL THEN 'removed' ELSE 'rebound' END
        AS change_type,
    old_action, new_action
FROM compared
WHERE old_action IS DISTINCT FROM new_action
