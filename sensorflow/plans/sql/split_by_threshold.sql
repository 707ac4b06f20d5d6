-- uses: readings
SELECT seq, id, "timestamp", temperature,
       CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS route
FROM readings
