-- Each host's newest file of each kind.
SELECT file_id, host, kind
FROM config_files
QUALIFY row_number() OVER (PARTITION BY host, kind ORDER BY saved_at DESC, file_id DESC) = 1
