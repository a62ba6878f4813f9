WITH listings AS (
    SELECT DISTINCT
        seq, host, ts, payload,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'ARRAY', payload -> '$[*].num', NULL) END AS nums
    FROM captures
    WHERE source = 'workspaces'
)
SELECT
    seq, host, ts,
    [n FOR n IN range(1, 21) IF NOT list_contains(nums::VARCHAR[], n::VARCHAR)][1]::INT AS slot,
    CASE WHEN payload IS NULL THEN 'no payload' WHEN nums IS NULL THEN 'not a JSON array' END AS error
FROM listings
