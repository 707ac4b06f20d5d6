-- uses: readings
WITH marked AS (
  SELECT id, "timestamp", temperature,
         max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM readings
), pairs AS (
  SELECT id, temperature, s AS window_start, s + 15 AS window_end, coalesce(newest >= s + 16, false) AS late
  FROM (SELECT *, ("timestamp" // 5) * 5 - k * 5 AS s FROM marked CROSS JOIN range(3) t(k))
)
SELECT id, window_start, window_end, min(temperature) FILTER (NOT late) AS published_min,
       min(temperature) AS corrected_min, count(*) FILTER (late) AS late_readings
FROM pairs GROUP BY 1, 2, 3
HAVING min(temperature) FILTER (NOT late) IS DISTINCT FROM min(temperature)
