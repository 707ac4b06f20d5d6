-- uses: readings
SELECT id, s AS window_start, s + 15 AS window_end, min(temperature) AS min_temperature
FROM (SELECT id, temperature, ("timestamp" // 5) * 5 - k * 5 AS s
      FROM readings CROSS JOIN range(3) t(k))
GROUP BY 1, 2, 3
