WITH listings AS (
    SELECT * FROM captures
    WHERE source = 'profile_list' AND payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY ts DESC, seq DESC) = 1
), offers AS (
    SELECT
        *,
        unnest(['Performance', 'Balanced', 'Power Saver', 'Cancel']) AS option_name,
        unnest(['performance', 'balanced', 'power-saver', '']) AS word
    FROM listings
)
SELECT host, option_name, seq FROM offers WHERE payload <> '' AND contains(payload, word)
