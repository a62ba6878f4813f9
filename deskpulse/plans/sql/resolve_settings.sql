WITH wanted AS (
    SELECT
        host,
        unnest(['cpu_warn', 'cpu_crit', 'unit', 'dt', 'disk_low', 'temp_warn', 'temp_crit']) AS name,
        unnest(['50', '80', 'MB', '3', '10', '70', '90']) AS standard
    FROM hosts
), overrides AS (
    SELECT * FROM host_settings
    WHERE value IS NOT NULL
        AND (name IN ('cpu_warn', 'cpu_crit') OR value <> '')
        AND (name NOT IN ('temp_warn', 'temp_crit') OR value <> '0')
    QUALIFY row_number() OVER (PARTITION BY host, name ORDER BY precedence DESC, set_at DESC, setting_id DESC) = 1
)
SELECT host, name, coalesce(value, standard) AS value, coalesce(precedence, 0) AS precedence
FROM wanted LEFT JOIN overrides USING (host, name)
