WITH singles AS (
    SELECT s.*, lower([f FOR f IN fields IF f[1] = 'state:'][1][2]) = 'unknown' AS by_adapter
    FROM {{battery_single_status}} s JOIN {{split_captures}} USING (seq)
)
SELECT
    seq, host, ts, 'acpi' AS source,
    CASE
        WHEN n_batteries = 0 THEN '[cross] [battery]'
        WHEN state = 'discharging' THEN format('[battery] {}%', pct)
        WHEN state = 'full' THEN format('[plug] {}%', pct)
        WHEN state = 'unknown' THEN format('[question] [battery] {}%', pct)
        ELSE format('[bolt] [plug] {}%', pct)
    END AS full_text,
    urgent
FROM {{battery_pack_status}}
WHERE error IS NULL
UNION ALL
SELECT
    seq, host, ts, 'upower',
    format('[level{}] {}%', band, pct) || CASE state
        WHEN 'discharging' THEN if(by_adapter, ' DIS', ' [down]')
        WHEN 'charging' THEN if(by_adapter, ' CHR', ' [up]')
        ELSE ''
    END,
    urgent
FROM singles
WHERE error IS NULL
UNION ALL
SELECT seq, g.host, g.ts, 'sysfs', format('{}:[level{}] :{}%', trim(lines[2], E' \t\r'), band, pct), false
FROM {{battery_gauge_status}} g JOIN {{split_captures}} USING (seq)
WHERE error IS NULL
