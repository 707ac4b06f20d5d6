-- uses: readings
WITH marked AS (
  SELECT seq, id, "timestamp",
         max("timestamp" * 1000 - 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM readings
)
SELECT seq, id, s AS window_start, s + 15 AS window_end, wm AS watermark_ms
FROM (SELECT *, ("timestamp" // 5) * 5 - k * 5 AS s FROM marked CROSS JOIN range(3) t(k))
WHERE wm IS NOT NULL AND (s + 15) * 1000 - 1 <= wm
