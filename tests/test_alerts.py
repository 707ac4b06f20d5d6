import random

from sensorflow.operators import alerts
from sensorflow.operators.sequence import plan_layout
from tests.helpers import _order_key, readings_df, sorted_rows


def fold(rows, delay=5000):
    """Row-by-row reference: alerts and per-reading (fired, pending)."""
    by_id = {}
    for seq, sid, _, t, a in sorted(rows):
        by_id.setdefault(sid, []).append((seq, t, a))
    fired_all, trace = [], {}
    for sid, items in by_id.items():
        prev, d = 0.0, None
        for seq, t, a in items:
            fired = None
            if d is not None and d <= a:
                fired, d = d, None
                fired_all.append((sid, fired))
            if t > prev and d is None:
                d = a + delay
            elif t < prev:
                d = None
            prev = t
            trace[seq] = (fired, d)
        if d is not None:
            fired_all.append((sid, d))
    return sorted(fired_all, key=_order_key), trace


def test_fixture_cases(spark):
    cases = {
        "k0": ([(0, 7)], [5000]),
        "k1": ([(0, 0)], []),
        "k2": ([(0, 10), (1000, 11), (2000, 11)], [5000]),
        "k3": ([(0, 10), (4999, 9)], []),
        "k4": ([(0, 10), (5000, 9)], [5000]),
        "k5": ([(0, -5), (1000, -4)], [6000]),
        "k6": ([(0, 1), (3000, 2), (6000, 3)], [5000, 11000]),
    }
    rows = []
    seq = 0
    for sid, (readings, _) in cases.items():
        for a, t in readings:
            seq += 1
            rows.append((seq, sid, 0, float(t), a))
    df = readings_df(spark, rows)
    layout = plan_layout(df, rows_per_bucket=2, min_buckets=1)
    got = sorted_rows(alerts.rising_alerts(df, layout), ["id", "alert_ms"])
    exp = sorted(((sid, ms) for sid, (_, out) in cases.items() for ms in out), key=_order_key)
    assert got == exp


def test_segmented_fold_matches_reference_with_tiny_segments(spark):
    rnd = random.Random(9)
    rows, a = [], 0
    for seq in range(1, 1500):
        a += rnd.choice([0, 300, 700, 1200, 2600, 4900, 5000, 6000])
        sid = "hot" if rnd.random() < 0.6 else rnd.choice(["x", "y"])
        temp = rnd.choice([1.0, 2.0, 3.0]) if sid == "y" else round(rnd.uniform(-2, 10), 0)
        rows.append((seq, sid, 0, temp, a))
    df = readings_df(spark, rows)
    exp_alerts, exp_trace = fold(rows)
    for per_bucket in (7, 40, 100000):
        layout = plan_layout(df, rows_per_bucket=per_bucket, min_buckets=1)
        got = sorted_rows(alerts.rising_alerts(df, layout), ["id", "alert_ms"])
        assert got == exp_alerts, per_bucket
        trace = {r.seq: (r.fired_ms, r.deadline_ms) for r in alerts.alert_deadlines(df, layout).collect()}
        assert trace == exp_trace, per_bucket


def test_rising_only_key_across_segments(spark):
    # One key that never falls: deadlines chain across many small segments.
    rows = [(i, "up", 0, float(i), i * 1700) for i in range(1, 400)]
    df = readings_df(spark, rows)
    layout = plan_layout(df, rows_per_bucket=5, min_buckets=1)
    exp_alerts, _ = fold(rows)
    assert sorted_rows(alerts.rising_alerts(df, layout), ["id", "alert_ms"]) == exp_alerts


def test_hot_and_cold_keys_mixed(spark):
    rnd = random.Random(21)
    rows, a = [], 0
    for seq in range(1, 900):
        a += rnd.choice([0, 500, 2500, 4000, 5000, 7000])
        sid = "hot" if rnd.random() < 0.7 else rnd.choice(["c1", "c2", "c3"])
        rows.append((seq, sid, 0, float(rnd.randint(0, 6)), a))
    df = readings_df(spark, rows)
    layout = plan_layout(df, rows_per_bucket=120, key="id")
    assert [r.id for r in layout.hot.collect()] == ["hot"]
    exp_alerts, exp_trace = fold(rows)
    assert sorted_rows(alerts.rising_alerts(df, layout), ["id", "alert_ms"]) == exp_alerts
    trace = {r.seq: (r.fired_ms, r.deadline_ms) for r in alerts.alert_deadlines(df, layout).collect()}
    assert trace == exp_trace


def brute_exit(a, rise, fall, start, d, delay):
    """Fold rows ``start..`` from deadline ``d`` and return the one pending at the end."""
    for i in range(start, len(a)):
        _, d = alerts._step(d, a[i], rise[i], fall[i], delay)
    return d


def test_exit_tables_match_a_fold_from_every_row():
    rnd = random.Random(5)
    for case in range(300):
        n = rnd.randint(1, 60)
        steps = [0, 1, 499, 500, 1000, 2000] if case % 3 else [0, 1700, 2500]
        if case % 5 == 1:  # arrivals that sometimes go backwards
            steps = [-3000, -500, 0, 700, 2500, 6000]
        a, t = [], 0
        for _ in range(n):
            t += rnd.choice(steps)
            a.append(t)
        if case % 4 == 0:  # rising only: deadline chains that never merge
            rise, fall = [True] * n, [False] * n
        else:
            moves = [rnd.choice([1, 0, -1]) for _ in range(n)]
            rise, fall = [m > 0 for m in moves], [m < 0 for m in moves]
        delay = rnd.choice([0, 1000, 5000])
        after_set, after_none = alerts.exit_deadlines(a, rise, fall, delay)
        for m in range(n):
            assert after_set[m] == brute_exit(a, rise, fall, m + 1, a[m] + delay, delay)
            assert after_none[m] == brute_exit(a, rise, fall, m + 1, None, delay)


def test_stitched_entry_deadlines_match_a_fold():
    import pandas as pd

    from sensorflow.operators.sequence import BUCKET

    rnd = random.Random(13)
    kinds = set()
    for case in range(200):
        n = rnd.randint(2, 120)
        a, t, temps = [], 0, []
        steps = [0, 300, 1200, 2600] if case % 2 else [0, 2000, 5000, 7000]
        if case % 3 == 0:  # arrivals that sometimes go backwards
            steps = [-6000, -800, 0, 900, 3000, 5000]
        for _ in range(n):
            t += rnd.choice(steps)
            a.append(t)
            temps.append(float(rnd.randint(0, 3)) if case % 5 else float(len(temps)))
        prev = [0.0, *temps[:-1]]
        cuts = sorted(rnd.sample(range(1, n), rnd.randint(0, min(8, n - 1))))
        bounds = list(zip([0, *cuts], [*cuts, n]))
        summaries = []
        for b, (lo, hi) in enumerate(bounds):
            prior = max(a[:lo]) if lo else float("nan")
            pdf = pd.DataFrame({"seq": range(lo, hi), "arrival_ms": a[lo:hi],
                                "temperature": temps[lo:hi], "prev_value": prev[lo:hi],
                                "prior_max": prior})
            summaries.append(alerts.summarize_segment(5000)(("k", b), pdf))
        summary = pd.concat(summaries, ignore_index=True)
        kinds.update(summary["fixed"].tolist())
        entry = alerts.stitch_segments(("k",), summary)
        d, expected = None, []
        for i in range(n):
            if i in [lo for lo, _ in bounds]:
                expected.append(d)
            _, d = alerts._step(d, a[i], temps[i] > prev[i], temps[i] < prev[i], 5000)
        got = [None if pd.isna(x) else int(x) for x in entry["d_in"]]
        assert entry[BUCKET].tolist() == list(range(len(bounds)))
        assert got == expected, case
    assert kinds == {True, False}


def test_segmented_fold_with_arrivals_out_of_order(spark):
    rnd = random.Random(31)
    rows, a, level = [], 50_000, 0.0
    for seq in range(1, 1200):
        a = max(0, a + rnd.choice([-9000, -4000, -600, 0, 300, 1200, 2600, 5000]))
        sid = "hot" if rnd.random() < 0.7 else "cold"
        if sid == "hot" and seq < 600:  # rising or flat only: deadlines cross segments
            level += rnd.choice([0.0, 1.0])
            temp = level
        else:
            temp = float(rnd.randint(0, 4))
        rows.append((seq, sid, 0, temp, a))
    df = readings_df(spark, rows)
    exp_alerts, exp_trace = fold(rows)
    for per_bucket in (6, 50):
        layout = plan_layout(df, rows_per_bucket=per_bucket, min_buckets=1)
        got = sorted_rows(alerts.rising_alerts(df, layout), ["id", "alert_ms"])
        assert got == exp_alerts, per_bucket
        trace = {r.seq: (r.fired_ms, r.deadline_ms) for r in alerts.alert_deadlines(df, layout).collect()}
        assert trace == exp_trace, per_bucket
