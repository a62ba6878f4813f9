WITH newest AS (
    SELECT * FROM {{status_records}}
    QUALIFY row_number() OVER (PARTITION BY host, metric ORDER BY ts DESC, seq DESC) = 1
)
SELECT
    f.host,
    coalesce(string_agg(coalesce(label, '') || short_text, ' | ' ORDER BY block_no), '') AS bar_text,
    count(short_text)::INT AS n_shown,
    max(ts) AS as_of
FROM {{current_files}} f
LEFT JOIN {{bar_blocks}} b USING (file_id)
LEFT JOIN newest n ON n.host = f.host AND n.metric = b.block_name
WHERE kind = 'bar'
GROUP BY f.host
