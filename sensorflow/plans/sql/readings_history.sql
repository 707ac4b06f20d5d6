-- All readings of feed and topic in one form and one time unit, without producer retries.
WITH sent AS (
  SELECT *, regexp_replace(decode(value), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare
  FROM sensor_topic r
  WHERE NOT EXISTS (
    SELECT 1 FROM sensor_topic b
    WHERE b.topic = r.topic AND b."partition" = r."partition" AND b."offset" = r."offset" - 1
      AND b.key IS NOT DISTINCT FROM r.key AND b.value IS NOT DISTINCT FROM r.value)
), forms AS (
  SELECT *, 1 AS form, bare AS line FROM sent
  UNION ALL
  SELECT *, 2, bare[15:-2] FROM sent WHERE starts_with(bare, 'SensorReading(') AND ends_with(bare, ')')
), fields AS (
  SELECT *, string_split(line, ',') AS f, len(string_split(regexp_replace(line, ',+$', ''), ',')) AS n FROM forms
), stripped AS (
  SELECT *, list_transform(f[1:3], lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS s FROM fields
), typed AS (
  SELECT topic, "partition", "offset", "timestamp" AS sent_at, form, s[1] AS id,
         CASE WHEN regexp_full_match(s[2], '[+-]?[0-9]+') THEN TRY_CAST(s[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(s[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(s[3] AS DOUBLE) END AS temperature
  FROM stripped WHERE n >= 3
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp", 3, j ->> '$.id', TRY_CAST(j ->> '$.timestamp' AS BIGINT),
         TRY_CAST(j ->> '$.temperature' AS DOUBLE)
  FROM (SELECT *, CASE WHEN json_valid(bare) THEN bare::JSON END AS j FROM sent)
  WHERE json_type(j, '$.id') = 'VARCHAR' AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), readings_of_all AS (
  SELECT 'feed' AS source, seq AS position, id, "timestamp" AS ts, temperature, arrival_ms AS received_ms
  FROM ({sensor_ingest})
  UNION ALL
  SELECT topic || '-' || "partition", "offset", id, ts, temperature, epoch_ms(sent_at)
  FROM typed WHERE ts IS NOT NULL AND isfinite(temperature)
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY form) = 1
)
SELECT source, position, id, CASE WHEN abs(ts) >= 100000000000 THEN ts ELSE ts * 1000 END AS event_ms,
       temperature, received_ms
FROM readings_of_all
