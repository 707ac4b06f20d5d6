-- uses: readings
WITH marked AS (
  SELECT seq, id, "timestamp", temperature,
         max("timestamp" * 1000 - 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM readings
)
SELECT seq, id, "timestamp", temperature, wm AS watermark_ms
FROM marked
WHERE wm IS NOT NULL AND (("timestamp" // 5) * 5 + 15) * 1000 - 1 <= wm
