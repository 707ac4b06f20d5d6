-- uses: readings
WITH latest AS (
  SELECT id, temperature FROM (
    SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS r FROM readings
  ) WHERE r = 1
)
SELECT t.sensor, coalesce(l.temperature, t.temp) AS temp
FROM temperatures t LEFT JOIN latest l ON l.id = t.sensor
UNION ALL
SELECT l.id, l.temperature FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM temperatures t WHERE t.sensor = l.id)
