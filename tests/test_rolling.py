import random

from pyspark.sql import functions as F

from sensorflow.operators import rolling
from sensorflow.operators.sequence import BUCKET, plan_layout, segment, tag_segments
from tests.helpers import SAMPLE_LINES, feed_rows, readings_df, sorted_rows
from sensorflow.operators import ingest


def random_readings(seed, n=400, ids=("hot", "a", "b", "c")):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        sid = "hot" if rnd.random() < 0.5 else rnd.choice(ids)
        rows.append((seq * 7, sid, 1000 + rnd.randint(-30, 30), round(rnd.uniform(-5, 40), 1), seq * 100))
    return rows


def brute(rows):
    """Per-key arrival-order values computed row by row."""
    out = {}
    state = {}
    for seq, sid, ts, t, _ in sorted(rows):
        n, total, first, prev = state.get(sid, (0, 0.0, ts, 0.0))
        n += 1
        total += t
        out[seq] = (sid, n, total, first, prev, t)
        state[sid] = (n, total, first, t)
    return out


def test_two_level_matches_row_by_row(spark):
    rows = random_readings(1)
    df = readings_df(spark, rows)
    layout = plan_layout(df, rows_per_bucket=25, min_buckets=1)
    assert layout.buckets >= 10
    exp = brute(rows)
    for r in rolling.running_sum(df, layout).collect():
        sid, n, total, first, _, _ = exp[r.seq]
        assert r.id == sid and r.timestamp == first and abs(r.temperature - total) < 1e-9
    for r in rolling.temperature_direction(df, layout).collect():
        prev, t = exp[r.seq][4], exp[r.seq][5]
        assert r.prev_temperature == prev
        assert r.direction == ("rise" if t > prev else "fall" if t < prev else "flat")
    for r in rolling.rolling_reduce(df, layout).collect():
        sid, n, _, first, _, t = exp[r.seq]
        if n == 1:
            assert r.temperature == t
        else:
            assert r.timestamp == first + 10 * (n - 1) and r.temperature == t + 20


def test_result_independent_of_order_and_partitions(spark):
    rows = random_readings(2)
    rnd = random.Random(3)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a = readings_df(spark, rows)
    b = readings_df(spark, shuffled).repartition(7)
    la = plan_layout(a, rows_per_bucket=40, min_buckets=1)
    assert sorted_rows(rolling.count_sliding_max(a, la)) == sorted_rows(rolling.count_sliding_max(b, la))
    assert sorted_rows(rolling.running_sum(a, la)) == sorted_rows(rolling.running_sum(b, la))


def test_count_windows_fixture(spark):
    vals = [9, 1, 2, 3, 4, 5, 3, 2, 1, 0, 8]
    df = readings_df(spark, [(i + 1, "k", 0, float(v), 0) for i, v in enumerate(vals)])
    layout = plan_layout(df, rows_per_bucket=3, min_buckets=1)
    assert sorted_rows(rolling.count_tumbling_max(df, layout), ["n", "max_temperature"]) == [(5, 9.0), (10, 5.0)]
    assert sorted_rows(rolling.count_sliding_max(df, layout), ["n", "max_temperature"]) == [
        (2, 9.0), (4, 9.0), (6, 5.0), (8, 5.0), (10, 5.0)]


def test_sample_running_sum_and_reduce(spark):
    parsed = ingest.candidate_rows(feed_rows(spark, SAMPLE_LINES))
    layout = plan_layout(parsed, min_buckets=2)
    sums = {r.seq: (r.timestamp, round(r.temperature, 4)) for r in rolling.running_sum(parsed, layout).collect()}
    assert [sums[s] for s in (1, 5, 6)] == [(1547718199, 35.8002), (1547718199, 71.4002), (1547718199, 106.5002)]
    red = {r.seq: (r.timestamp, round(r.temperature, 6)) for r in rolling.rolling_reduce(parsed, layout).collect()}
    assert red[5] == (1547718209, 55.6) and red[6] == (1547718219, 55.1)
    assert red[4] == (1547718205, 38.101068)
    sliding = sorted_rows(rolling.count_sliding_max(parsed, layout), ["id", "n", "max_temperature"])
    assert sliding == [("sensor_1", 2, 35.80018327300259)]
    assert rolling.count_tumbling_max(parsed, layout).count() == 0


def test_hot_keys_only_are_split(spark):
    rows = random_readings(5, n=600)
    df = readings_df(spark, rows)
    layout = plan_layout(df, rows_per_bucket=100, key="id")
    assert [r.id for r in layout.hot.collect()] == ["hot"]
    exp = brute(rows)
    got = {r.seq: r for r in rolling.running_sum(df, layout).collect()}
    assert len(got) == len(rows)
    for seq, (sid, n, total, first, _, _) in exp.items():
        assert got[seq].id == sid and got[seq].timestamp == first
        assert abs(got[seq].temperature - total) < 1e-9
    pos = {(r.id, r.n) for r in rolling.positions(df, layout).collect()}
    assert pos == {(sid, n) for sid, n, *_ in exp.values()}


def test_segments_hold_even_row_counts_with_a_stray_order_and_rejected_lines(spark):
    rows = [(i, "hot" if i % 2 else None, 0, 1.0, i) for i in range(1, 4001)]
    rows.append((1 << 60, "hot", 0, 1.0, 1 << 40))
    df = readings_df(spark, rows)
    layout = plan_layout(df, rows_per_bucket=100, key="id")
    tagged = tag_segments(df, layout, "id")
    sizes = [r["count"] for r in tagged.groupBy("id", BUCKET).count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) <= 200
    placed = segment(df, layout, "id").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in placed) < len(rows) / 2
