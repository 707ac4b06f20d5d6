-- uses: readings
SELECT seq, id, "timestamp", temperature FROM readings WHERE starts_with(id, 'sensor_1')
