WITH moved AS (
    SELECT coalesce(site, 'unknown') AS site, day, host, sum(rx + tx)::BIGINT AS total_bytes
    FROM {{counter_pairs}} LEFT JOIN hosts USING (host)
    WHERE iface <> 'lo' AND NOT fell
    GROUP BY 1, 2, 3
    HAVING total_bytes > 0
)
SELECT
    site, day, (row_number() OVER (PARTITION BY site, day ORDER BY total_bytes DESC, host))::INT AS place,
    host, total_bytes, total_bytes / sum(total_bytes) OVER (PARTITION BY site, day) AS share
FROM moved
QUALIFY place <= 10
