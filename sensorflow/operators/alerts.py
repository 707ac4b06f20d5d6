"""Rising-temperature alerts with cancellable per-sensor deadlines.

Per sensor, in arrival order, the state is ``(prev, deadline)`` starting at
``(0.0, none)``.  For a reading arriving at ``a``:

1. a deadline ``d <= a`` fires first (one alert at ``d``; the deadline clears);
2. a rise (``temperature > prev``) with no deadline sets ``a + delay``;
   a fall clears the deadline; ties and rises with a deadline change nothing;
3. ``prev`` becomes the temperature.

A deadline still pending after a sensor's last reading fires as well.

The fold is sequential, so a sensor with a large share of the feed cannot be
handed to one task.  It is computed in three passes over ``(id, bucket)``
segments of bounded size (``sensorflow.operators.sequence``):

* **summarize** (per segment): rise/fall is known from the two-level previous
  value, so the only state crossing a segment boundary is the pending
  deadline.  An entering deadline ``d_in`` is at most the sensor's largest
  earlier arrival plus ``delay`` (a small per-segment aggregate); it matters
  only until the first reading at or after it (always a new running maximum
  of arrival time) or the first fall.  The segment's exit deadline is
  therefore tabulated for those running-maximum readings up to the bound,
  all from one backward pass (``exit_deadlines``).  No order of arrival
  times is assumed.
* **stitch** (per sensor, over its small segment summaries in order): resolve
  each segment's entering deadline.
* **replay** (per segment): rerun the fold from the resolved entry state and
  emit, per reading, the deadline that fired and the deadline pending after it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.executor import ship_by_value
from sensorflow.operators.sequence import BUCKET, COLD, SeqLayout, keyed_sequence

ship_by_value(__name__)

ALERT_SUFFIX = "传感器温度在5秒内连续上升"  # "sensor temperature rose continuously within 5 seconds"
DEFAULT_DELAY_MS = 5000

SUMMARY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField(BUCKET, T.LongType()),
    T.StructField("fixed", T.BooleanType()),
    T.StructField("none_exit", T.LongType()),
    T.StructField("has_fall", T.BooleanType()),
    T.StructField("fall_exit", T.LongType()),
    T.StructField("cand_a", T.ArrayType(T.LongType())),
    T.StructField("cand_exit", T.ArrayType(T.LongType())),
])

ENTRY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField(BUCKET, T.LongType()),
    T.StructField("d_in", T.LongType()),
    T.StructField("is_last", T.BooleanType()),
])

TRACE_SCHEMA = T.StructType([
    T.StructField("final", T.BooleanType()),
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("fired_ms", T.LongType()),
    T.StructField("deadline_ms", T.LongType()),
])


def _step(d, a, rise, fall, delay):
    """One reading: returns (fired, deadline after)."""
    fired = None
    if d is not None and d <= a:
        fired, d = d, None
    if rise:
        if d is None:
            d = a + delay
    elif fall:
        d = None
    return fired, d


def _sorted_arrays(pdf):
    pdf = pdf.sort_values("seq", kind="stable")
    temp = pdf["temperature"].to_numpy()
    prev = pdf["prev_value"].to_numpy()
    return (pdf, pdf["arrival_ms"].astype("int64").tolist(),
            (temp > prev).tolist(), (temp < prev).tolist())


def next_reaching(a, delay):
    """For each row ``m``, the first later row ``j`` with ``a[j] >= a[m] + delay`` (else ``n``).

    Sorted arrivals take a binary search; otherwise a right-to-left pass keeps
    the chain of later running maxima and searches it, O(n log n) either way.
    """
    n = len(a)
    arr = np.asarray(a, dtype=np.int64)
    if n < 2 or bool(np.all(arr[1:] >= arr[:-1])):
        return np.maximum(np.searchsorted(arr, arr + delay, side="left"),
                          np.arange(1, n + 1)).tolist()
    out = [n] * n
    chain, neg = [], []  # indices of a[m+1:]'s running maxima; -value ascends along the list
    for m in range(n - 1, -1, -1):
        p = bisect_right(neg, -(a[m] + delay))
        if p:
            out[m] = chain[p - 1]
        while neg and -neg[-1] <= a[m]:
            neg.pop()
            chain.pop()
        neg.append(-a[m])
        chain.append(m)
    return out


def exit_deadlines(a, rise, fall, delay):
    """Segment exit deadline for each row at which the state is reset.

    Returns ``(after_set, after_none)``: the deadline pending after the last
    row when, just after row ``m``, the deadline ``a[m] + delay`` is pending,
    or no deadline is.  The state after a row where a deadline fires depends
    on that row alone, so both tables fill from the last row back, each entry
    taking the first later event: the first row the deadline reaches
    (``next_reaching``) or the next fall, and for no deadline the next rise.
    O(n log n) for every entry point at once.
    """
    n = len(a)
    reach = next_reaching(a, delay)
    after_set = [None] * n
    after_none = [None] * n
    next_rise = next_fall = n
    for m in range(n - 1, -1, -1):
        after_none[m] = after_set[next_rise] if next_rise < n else None
        j = reach[m]
        if next_fall < j:
            after_set[m] = after_none[next_fall]
        elif j < n:
            after_set[m] = after_set[j] if rise[j] else after_none[j]
        else:
            after_set[m] = a[m] + delay
        if rise[m]:
            next_rise = m
        if fall[m]:
            next_fall = m
    return after_set, after_none


def summarize_segment(delay: int):
    """Per-segment table of exit deadlines by entering deadline (runs on executors).

    An entering deadline ``d`` first fires at the first reading with arrival
    ``>= d``, which is a running maximum of arrival time; after it fires no
    deadline is pending before that row is applied, so the exit is
    ``after_set[k]`` when row ``k`` rises and ``after_none[k]`` otherwise.  A
    fall before that row clears ``d`` (exit ``after_none[fall]``), and with
    neither ``d`` stays pending.  ``prior_max`` (the sensor's largest earlier
    arrival) bounds ``d`` by ``prior_max + delay``, so the table stops at the
    first running maximum past that bound; the first segment of a sensor has
    no entering deadline at all.

    Most segments are *fixed*: every entering deadline gives the same exit.
    Those ship one scalar and no arrays, so a hot sensor's stitch holds arrays
    only for segments whose exit really depends on the entering deadline.
    """

    def run(key, pdf):
        pdf, a, rise, fall = _sorted_arrays(pdf)
        n = len(a)
        prior = pdf["prior_max"].iloc[0]
        ff = next((i for i, f in enumerate(fall) if f), n)
        after_set, after_none = exit_deadlines(a, rise, fall, delay)

        def exit_at(k):
            return after_set[k] if rise[k] else after_none[k]

        none_exit = exit_at(0)
        fall_exit = after_none[ff] if ff < n else None
        cand_a, cand_exit, covers = [], [], True
        if not pd.isna(prior):
            arr = np.asarray(a[:min(ff, n - 1) + 1], dtype=np.int64)
            running = np.maximum.accumulate(arr)
            records = np.flatnonzero(np.concatenate([[True], arr[1:] > running[:-1]]))
            stop = int(np.searchsorted(arr[records], int(prior) + delay, side="left"))
            covers = stop < len(records)
            records = records[:stop + 1].tolist()
            cand_a = [a[k] for k in records]
            cand_exit = [exit_at(k) for k in records]
        fixed = (all(e == none_exit for e in cand_exit)
                 and (covers or (ff < n and fall_exit == none_exit)))
        return pd.DataFrame({
            "id": [key[0]], BUCKET: [key[1]], "fixed": [fixed],
            "none_exit": pd.array([none_exit], dtype="Int64"), "has_fall": [ff < n],
            "fall_exit": pd.array([fall_exit], dtype="Int64"),
            "cand_a": [[] if fixed else cand_a], "cand_exit": [[] if fixed else cand_exit],
        })

    return run


def _opt_int(x):
    return None if pd.isna(x) else int(x)


def stitch_segments(key, pdf):
    """Resolve each segment's entering deadline for one sensor."""
    pdf = pdf.sort_values(BUCKET, kind="stable")
    d = None
    d_in = []
    for fixed, none_exit, has_fall, fall_exit, cand_a, cand_exit in zip(
            pdf["fixed"], pdf["none_exit"], pdf["has_fall"], pdf["fall_exit"],
            pdf["cand_a"], pdf["cand_exit"]):
        d_in.append(d)
        if fixed or d is None:
            d = _opt_int(none_exit)
            continue
        j = bisect_left(list(cand_a), d)
        if j < len(cand_a):
            d = _opt_int(cand_exit[j])
        elif has_fall:
            d = _opt_int(fall_exit)
        # else: no reading reached the deadline and nothing fell - it stays pending.
    is_last = [False] * len(pdf)
    is_last[-1] = True
    return pd.DataFrame({"id": key[0], BUCKET: pdf[BUCKET].tolist(),
                         "d_in": pd.array(d_in, dtype="Int64"), "is_last": is_last})


def replay_segment(delay: int):
    """Per-reading fired and pending deadlines for one segment, from its entry state."""

    def run(key, pdf):
        pdf, a, rise, fall = _sorted_arrays(pdf)
        d0 = pdf["d_in"].iloc[0]
        d = None if pd.isna(d0) else int(d0)
        fired_out, pending_out = [], []
        for i in range(len(a)):
            fired, d = _step(d, a[i], rise[i], fall[i], delay)
            fired_out.append(fired)
            pending_out.append(d)
        out = pd.DataFrame({
            "final": False, "seq": pdf["seq"].astype("int64").to_numpy(), "id": key[0],
            "fired_ms": pd.array(fired_out, dtype="Int64"),
            "deadline_ms": pd.array(pending_out, dtype="Int64"),
        })
        if bool(pdf["is_last"].iloc[0]) and d is not None:
            tail = pd.DataFrame({"final": [True], "seq": pd.array([None], dtype="Int64"),
                                 "id": [key[0]], "fired_ms": pd.array([d], dtype="Int64"),
                                 "deadline_ms": pd.array([None], dtype="Int64")})
            out = pd.concat([out, tail], ignore_index=True)
        return out

    return run


def _with_entry_deadlines(keyed: DataFrame, delay_ms: int) -> DataFrame:
    """Join each segment's entering deadline (``d_in``) and last-segment flag (``is_last``)."""
    hot = keyed.filter(F.col(BUCKET) != COLD)
    # Largest arrival in the sensor's earlier segments: bounds the entering deadline.
    earlier = Window.partitionBy("id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = (hot.groupBy("id", BUCKET).agg(F.max("arrival_ms").alias("__amax"))
             .select("id", BUCKET, F.max("__amax").over(earlier).alias("prior_max")))
    summary = (hot.join(prior, ["id", BUCKET], "left")
               .groupBy("id", BUCKET).applyInPandas(summarize_segment(delay_ms), SUMMARY_SCHEMA))
    entry = summary.groupBy("id").applyInPandas(stitch_segments, ENTRY_SCHEMA)
    return (keyed.join(entry, ["id", BUCKET], "left")
            .withColumn("is_last", F.coalesce(F.col("is_last"), F.lit(True))))


def deadline_trace(readings: DataFrame, layout: SeqLayout, delay_ms: int = DEFAULT_DELAY_MS,
                   initial: float = 0.0, dedupe: bool = True) -> DataFrame:
    """Per reading: the deadline that fired just before it and the one pending after it.

    Also carries one ``final`` row per sensor whose deadline is still pending
    after its last reading (it fires too).  Columns:
    ``final, seq, id, fired_ms, deadline_ms``.
    """
    keyed = keyed_sequence(readings, layout, time=None, initial_prev=initial,
                           dedupe=dedupe, keep_bucket=True)
    keyed = keyed.select("id", BUCKET, "seq", "arrival_ms", "temperature", "prev_value")
    # Only hot sensors have several segments; the others enter with no deadline.
    if not layout.segmented:
        segments = keyed.withColumn("d_in", F.lit(None).cast("bigint")).withColumn("is_last", F.lit(True))
    else:
        segments = _with_entry_deadlines(keyed, delay_ms)
    return segments.groupBy("id", BUCKET).applyInPandas(replay_segment(delay_ms), TRACE_SCHEMA)


def alert_deadlines(readings: DataFrame, layout: SeqLayout, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """``(seq, id, fired_ms, deadline_ms)`` for every reading."""
    trace = deadline_trace(readings, layout, delay_ms)
    return trace.filter(~F.col("final")).select("seq", "id", "fired_ms", "deadline_ms")


def rising_alerts(readings: DataFrame, layout: SeqLayout, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """``(id, alert_ms, message)`` for every fired deadline, including those pending at the end."""
    trace = deadline_trace(readings, layout, delay_ms)
    return (trace.filter(F.col("fired_ms").isNotNull())
            .select("id", F.col("fired_ms").alias("alert_ms"),
                    F.concat(F.col("id"), F.lit(ALERT_SUFFIX)).alias("message")))
