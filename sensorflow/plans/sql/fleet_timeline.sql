-- Every sensor's last reading before every window's end
WITH r AS (SELECT * FROM ({sensor_ingest})),
ends AS (SELECT (arrival_ms // 15000 + 1) * 15000 AS window_end_ms, count(DISTINCT id) AS active_sensors FROM r GROUP BY 1),
last AS (SELECT e.window_end_ms, r.id, arg_max(r.temperature, r.seq) AS temperature
         FROM ends e JOIN r ON r.arrival_ms < e.window_end_ms GROUP BY 1, 2)
SELECT window_end_ms, count(*) AS known_sensors, any_value(active_sensors) AS active_sensors, avg(temperature) AS avg_temperature,
       max(temperature) AS max_temperature, arg_min(id, (-temperature, id)) AS hottest_id
FROM last JOIN ends USING (window_end_ms) GROUP BY 1
