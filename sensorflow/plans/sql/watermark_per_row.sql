-- uses: readings
SELECT seq, id, "timestamp",
       max("timestamp" * 1000 - 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
FROM readings
