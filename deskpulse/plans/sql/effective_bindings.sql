-- What each key does in each file: its last binding with an action.
SELECT file_id, host, key_combo, arg_max(action, line_no) AS action
FROM {{config_bindings}}
WHERE action IS NOT NULL
GROUP BY ALL
