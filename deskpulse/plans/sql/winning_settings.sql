-- The non-empty override in force for each host and name.
SELECT host, name, arg_max(value, (precedence, set_at, setting_id)) AS value
FROM host_settings
WHERE value <> ''
GROUP BY ALL
