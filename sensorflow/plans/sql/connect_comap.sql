-- uses: readings
SELECT seq, id, temperature, 'high temperature warning' AS status FROM readings WHERE temperature > 30.0
UNION ALL
SELECT seq, id, CAST(NULL AS DOUBLE), 'healthy' FROM readings WHERE NOT (temperature > 30.0)
