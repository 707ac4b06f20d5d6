-- uses: readings
SELECT seq, id, 'Freezing warning' AS message FROM readings WHERE temperature < 32.0
