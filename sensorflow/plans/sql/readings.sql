-- Typed readings: one row per distinct accepted line_id.
SELECT DISTINCT line_id AS seq, id, ts AS "timestamp", temp_raw AS temperature,
       epoch_ms(arrived_at) AS arrival_ms
FROM (
SELECT line_id, line, arrived_at, f1 AS id,
       CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS ts,
       CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(f3 AS DOUBLE) END AS temp_raw,
       n_fields
FROM (
  SELECT line_id, line, arrived_at,
         len(string_split(regexp_replace(line, ',+$', ''), ',')) AS n_fields,
         regexp_replace(string_split(line, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(string_split(line, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(string_split(line, ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
  FROM reading_lines
)

) p
WHERE n_fields >= 3 AND ts IS NOT NULL AND temp_raw IS NOT NULL AND isfinite(temp_raw)
