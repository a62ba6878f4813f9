WITH usable AS (SELECT * FROM {{timely_readings}} WHERE isfinite(value))
SELECT hot.seq, hot.host, hot.ts, hot.value AS celsius, count(*) AS n_cpu, max(cpu.value) AS max_cpu
FROM usable hot
JOIN usable cpu ON cpu.host = hot.host AND cpu.us BETWEEN hot.us - 60000000 AND hot.us
WHERE hot.metric = 'temperature' AND hot.value >= 70 AND cpu.metric = 'cpu'
GROUP BY ALL
HAVING max_cpu < 50
