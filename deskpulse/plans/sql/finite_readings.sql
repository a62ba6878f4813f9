-- Each reading with a usable value once, with its time in microseconds and its UTC date.
SELECT DISTINCT *, epoch_us(ts) AS us, (ts AT TIME ZONE 'UTC')::DATE AS day
FROM readings
WHERE isfinite(value)
