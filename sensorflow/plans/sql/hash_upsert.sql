-- Doubles as JVM Double.toString text: DuckDB's shortest digits, re-laid out.
-- uses: readings
WITH src AS (
  SELECT id, temperature AS x FROM (
    SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS r FROM readings
  ) WHERE r = 1
),
t0 AS (SELECT id, x, CAST(abs(x) AS VARCHAR) AS s FROM src),
t1 AS (SELECT *, CASE WHEN contains(s, 'e') THEN split_part(s, 'e', 1) ELSE s END AS m,
              CASE WHEN contains(s, 'e') THEN CAST(split_part(s, 'e', 2) AS INTEGER) ELSE 0 END AS ex FROM t0),
t2 AS (SELECT *, split_part(m, '.', 1) AS ip,
              CASE WHEN contains(m, '.') THEN split_part(m, '.', 2) ELSE '' END AS fp FROM t1),
t3 AS (SELECT *, ip || fp AS dall, length(ip) + ex AS p FROM t2),
t4 AS (SELECT *, ltrim(dall, '0') AS dl, length(dall) - length(ltrim(dall, '0')) AS lz FROM t3),
t5 AS (SELECT *, coalesce(nullif(rtrim(dl, '0'), ''), '0') AS d, p - lz - 1 AS e FROM t4),
texted AS (
  SELECT id, x,
         CASE WHEN x = 0 THEN (CASE WHEN signbit(x) THEN '-0.0' ELSE '0.0' END)
              ELSE (CASE WHEN x < 0 THEN '-' ELSE '' END) ||
                   CASE WHEN e BETWEEN -3 AND 6 THEN
                          CASE WHEN e >= 0 THEN rpad(substr(d, 1, e + 1), CAST(e + 1 AS INTEGER), '0') || '.'
                                               || coalesce(nullif(substr(d, e + 2), ''), '0')
                               ELSE '0.' || repeat('0', CAST(-e - 1 AS BIGINT)) || d END
                        ELSE substr(d, 1, 1) || '.' || coalesce(nullif(substr(d, 2), ''), '0')
                             || 'E' || CAST(e AS VARCHAR) END
         END AS txt
  FROM t5)
SELECT h.hash, h.field, h.value FROM hash_entries h
WHERE NOT (h.hash = 'sensor_temperature' AND h.field IN (SELECT id FROM texted))
UNION ALL
SELECT 'sensor_temperature', id, txt FROM texted
