WITH scaled AS (
    SELECT *, abs(value)::VARCHAR::DECIMAL(36, 18) * if(metric = 'temperature', 10, 1) AS size
    FROM {{graded_readings}}
), evened AS (
    SELECT *, floor(size)::BIGINT + (size % 1 > 0.5 OR size % 2 = 1.5)::INT AS n FROM scaled
), texts AS (
    SELECT
        *,
        if(value < 0 AND n > 0, '-', '') AS sign,
        CASE
            WHEN metric = 'temperature' THEN sign || (n // 10) || '.' || (n % 10) || '°C'
            WHEN metric = 'cpu' AND sign = '' AND n < 10 THEN '0' || n || '%'
            ELSE sign || n || '%'
        END AS short_text
    FROM evened
)
SELECT
    seq, host, ts, metric, metric || ' ' || short_text AS full_text, short_text,
    CASE severity
        WHEN 'notice' THEN '#5FA8D3' WHEN 'warning' THEN '#E9C46A'
        WHEN 'high' THEN '#F4845F' WHEN 'critical' THEN '#D7263D'
    END AS color,
    urgent
FROM texts
