from pyspark.sql import functions as F

from sensorflow.operators import ingest, watermarks
from sensorflow.operators.sequence import plan_layout
from tests.helpers import SAMPLE_LINES, feed_rows, readings_df, sorted_rows

BASE = 1547718000


def sensor_1_minimums(spark, candidate):
    parsed = ingest.candidate_rows(feed_rows(spark, SAMPLE_LINES))
    layout = plan_layout(parsed, min_buckets=3)
    marked = watermarks.with_watermark(parsed, layout, candidate)
    out = watermarks.watermarked_min(marked)
    rows = out.filter(F.col("id") == "sensor_1").collect()
    return {r.window_start - BASE: round(r.min_temperature, 1) for r in rows}, out.count()


def test_policies_on_sample(spark):
    none, n_none = sensor_1_minimums(spark, F.lit(None).cast("bigint"))
    assert none == {175: 35.1, 180: 35.1, 185: 35.1, 190: 35.6, 195: 35.8} and n_none == 14
    bounded, n = sensor_1_minimums(spark, watermarks.bounded_candidate(1000))
    assert bounded == {185: 35.8, 190: 35.6, 195: 35.8} and n == 12
    periodic, n = sensor_1_minimums(spark, watermarks.bounded_candidate(3000))
    assert periodic == {185: 35.8, 190: 35.6, 195: 35.8} and n == 12
    punct, n = sensor_1_minimums(spark, watermarks.punctuated_candidate("sensor_1"))
    assert punct == {185: 35.1, 190: 35.6, 195: 35.8} and n == 12
    asc, n = sensor_1_minimums(spark, watermarks.ascending_candidate())
    assert asc == {185: 35.8, 190: 35.8, 195: 35.8} and n == 12


def test_global_running_max_matches_scan(spark):
    import random
    rnd = random.Random(4)
    rows = [(i, f"s{rnd.randint(0, 5)}", 1000 + rnd.randint(-50, 50), 1.0, i) for i in range(1, 500)]
    df = readings_df(spark, rows)
    layout = plan_layout(df, rows_per_bucket=20, min_buckets=1)
    got = {r.seq: r.watermark_ms for r in watermarks.with_watermark(
        df, layout, watermarks.bounded_candidate(1000)).collect()}
    best = None
    for seq, _, ts, _, _ in rows:
        assert got[seq] == best
        best = max(best if best is not None else ts * 1000 - 1000, ts * 1000 - 1000)


def test_extreme_timestamps_neither_stop_nor_skew_the_job(spark):
    top = (1 << 63) - 1
    lines = [f"s1, {t}, {v}" for t, v in [(-top - 1, 1), (100, 2), (top, 3), (100, 4), (-top, 5)]]
    parsed = ingest.candidate_rows(feed_rows(spark, lines))
    marked = watermarks.with_watermark(parsed, plan_layout(parsed, min_buckets=2),
                                       watermarks.bounded_candidate(1000))
    found = sorted_rows(watermarks.watermarked_min(marked), ["window_start", "min_temperature"])
    assert found == [(90, 2.0), (95, 2.0), (100, 2.0)]
    late = {r.seq for r in watermarks.late_readings(marked).collect()}
    assert late == {4}
