-- Each battery reading beside the one before it, and whether the two are one unbroken discharge.
SELECT
    *,
    lag(us) OVER w AS earlier_us,
    lag(value) OVER w AS earlier_value,
    coalesce(state = 'discharging' AND lag(state) OVER w = state AND us - earlier_us <= 600000000, false) AS unbroken
FROM {{finite_readings}}
WHERE metric IN ('battery', 'battery_pack')
WINDOW w AS (PARTITION BY host, metric ORDER BY ts, seq)
