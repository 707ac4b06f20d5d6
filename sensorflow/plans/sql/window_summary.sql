-- uses: readings
SELECT id, s AS window_start_ms, s + 15000 AS window_end_ms, count(*) AS readings,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       arg_min(temperature, seq) AS first_temperature, arg_max(temperature, seq) AS last_temperature
FROM (SELECT *, (arrival_ms // 5000) * 5000 - k * 5000 AS s FROM readings CROSS JOIN range(3) t(k))
GROUP BY 1, 2
