-- uses: readings
SELECT seq, id, temperature, prev_temperature,
       CASE WHEN temperature > prev_temperature THEN 'rise'
            WHEN temperature < prev_temperature THEN 'fall' ELSE 'flat' END AS direction
FROM (
  SELECT seq, id, temperature,
         coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq), 0.0) AS prev_temperature
  FROM readings
)
