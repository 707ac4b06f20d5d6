-- uses: readings
WITH latest AS (
  SELECT id, arg_max(temperature, seq) AS last_temperature FROM readings GROUP BY id
), held AS (
  SELECT 'table' AS store, sensor AS id, temp AS number FROM temperatures WHERE sensor IS NOT NULL
  UNION ALL
  SELECT 'hash', field, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                             THEN TRY_CAST(t AS DOUBLE) END
  FROM (SELECT *, regexp_replace("value", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM hash_entries)
  WHERE hash = 'sensor_temperature' AND field IS NOT NULL
), ids AS (
  SELECT id FROM latest UNION SELECT id FROM held
), states AS (
  SELECT i.id, s.store, any_value(l.last_temperature) AS last_temperature,
         CASE WHEN count(h.id) = 0 THEN 'absent' WHEN any_value(l.last_temperature) IS NULL THEN 'retired'
              WHEN bool_and(coalesce(h.number = l.last_temperature, false)) THEN 'current'
              ELSE 'stale' END AS state
  FROM ids i CROSS JOIN (VALUES ('table'), ('hash')) s(store)
  LEFT JOIN latest l ON l.id = i.id LEFT JOIN held h ON h.id = i.id AND h.store = s.store
  GROUP BY i.id, s.store
)
SELECT id, any_value(last_temperature) AS last_temperature,
       max(state) FILTER (store = 'table') AS table_state, max(state) FILTER (store = 'hash') AS hash_state
FROM states GROUP BY id
