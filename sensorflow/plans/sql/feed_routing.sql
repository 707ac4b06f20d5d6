-- Readings, cold and hot readings with a warning, and rejected lines
WITH accepted AS (SELECT * FROM ({sensor_ingest})),
rejected AS (SELECT * FROM ({sensor_rejects}))
SELECT 'main' AS output, seq, id, temperature, CAST(NULL AS VARCHAR) AS text FROM accepted
UNION ALL SELECT 'freezing-warning', seq, NULL, NULL, 'Freezing warning' FROM accepted WHERE temperature < 32
UNION ALL SELECT 'high', seq, id, temperature, 'high temperature warning' FROM accepted WHERE temperature > 30
UNION ALL SELECT 'rejected', line_id, NULL, NULL, line FROM rejected
