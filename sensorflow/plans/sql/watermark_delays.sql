-- Each delay on its own, from the newest event time before each reading
WITH newest AS (SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
                FROM ({sensor_ingest})),
pairs AS (SELECT d.delay_ms, r.seq, r.id, r.temperature, s.k, (r."timestamp" // 5) * 5 - 5 * s.k AS start,
                 coalesce((((r."timestamp" // 5) * 5 - 5 * s.k + 15)::HUGEINT * 1000 - 1) <= top::HUGEINT * 1000 - d.delay_ms, false) AS late
          FROM newest r, range(3) s(k), (SELECT unnest([1, 1000, 3000, 10000, 30000, 60000, 300000, 600000])::BIGINT AS delay_ms) d
          WHERE abs(r."timestamp"::HUGEINT) < 9000000000000000000),
windows AS (SELECT delay_ms, id, start, min(temperature) AS lowest, min(temperature) FILTER (NOT late) AS published
            FROM pairs GROUP BY ALL)
SELECT p.*, w.missing_windows, w.wrong_windows
FROM (SELECT delay_ms, count(*) FILTER (late) AS late_pairs, count(*) FILTER (late AND k = 0) AS late_readings
      FROM pairs GROUP BY 1) p
JOIN (SELECT delay_ms, count(*) FILTER (published IS NULL) AS missing_windows,
             count(*) FILTER (published > lowest) AS wrong_windows FROM windows GROUP BY 1) w USING (delay_ms)
