import pytest

from sensorflow.operators import windows
from tests.helpers import readings_df, sorted_rows


@pytest.mark.parametrize("batch", [1, 10_000])
def test_reducer_sees_each_window_in_arrival_order(spark, batch):
    rows = [(i, "ab"[i % 2], 0, float(i * 7 % 11), i * 1300) for i in range(1, 60)]
    readings = readings_df(spark, rows).repartition(3)
    expected = {}
    for _, sensor, _, value, at in rows:
        for start in range(at // 5000 * 5000 - 10_000, at + 1, 5000):
            key = (sensor, start)
            expected[key] = expected[key] / 2 - value if key in expected else value
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        found = windows.arrival_reduce(readings, lambda a, b: a / 2 - b).collect()
        lowest = sorted_rows(windows.arrival_reduce(readings, min))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.id, r.window_start_ms): r.temperature for r in found} == expected
    assert lowest == sorted_rows(windows.sliding_min_arrival(readings))
