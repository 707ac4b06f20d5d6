-- uses: readings
SELECT 'main' AS channel, seq, id, temperature, CAST(NULL AS VARCHAR) AS message FROM readings
UNION ALL
SELECT 'side', seq, NULL, NULL, 'Freezing warning' FROM readings WHERE temperature < 32.0
