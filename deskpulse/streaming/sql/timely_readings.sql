-- Each reading whose timestamp is within ten minutes of its arrival, once.
SELECT DISTINCT *, epoch_us(ts) AS us FROM readings WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 600000000
