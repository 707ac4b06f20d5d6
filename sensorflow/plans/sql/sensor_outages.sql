-- uses: readings
WITH ordered AS (
  SELECT id, arrival_ms AS silent_from_ms,
         lead(arrival_ms) OVER (PARTITION BY id ORDER BY arrival_ms) AS silent_until_ms
  FROM readings
)
SELECT id, silent_from_ms, silent_until_ms FROM ordered
WHERE coalesce(silent_until_ms, (SELECT epoch_ms(max(arrived_at)) FROM reading_lines)) - silent_from_ms > 15000
