"""Time-window aggregates over epoch-aligned, half-open windows.

A window is ``[start, start + size)`` with ``start`` a multiple of ``slide``;
a row at time ``t`` is in every such window containing ``t`` (one window when
``slide == size``, three for 15 s every 5 s).  Window membership is integer
arithmetic on epoch values, expanded with ``explode(sequence(...))`` and
aggregated with a map-side-combined ``groupBy``, so a hot sensor costs one
partial row per window and map task.

Count windows need each row's position per key; they build on
``sensorflow.operators.sequence``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.executor import ship_by_value
from sensorflow.operators.ingest import drop_rejected

ship_by_value(__name__)

ROWS_PER_TASK = 500_000


def window_starts(t: Column, size: int, slide: int) -> Column:
    """Array of the starts of all windows of ``size`` every ``slide`` containing ``t``.

    A time within ``size`` of the ends of the 64-bit range lies in no window, as its bounds would overflow.
    """
    into = F.pmod(t, F.lit(slide))
    last = t - into
    first = last - F.floor((F.lit(size - 1) - into) / F.lit(slide)) * F.lit(slide)
    inside = t.between(-(1 << 63) + size + slide, (1 << 63) - 1 - size)
    return F.when(inside, F.sequence(first, last, F.lit(slide).cast("bigint")))


def expand_windows(rows: DataFrame, time: str, size: int, slide: int,
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per input row and window containing it, with the window bounds."""
    return (rows.withColumn(start, F.explode(window_starts(F.col(time).cast("bigint"), size, slide)))
            .withColumn(end, F.col(start) + F.lit(size)))


def windowed_min(rows: DataFrame, time: str, size: int, slide: int,
                 key: str = "id", value: str = "temperature",
                 start: str = "window_start", end: str = "window_end",
                 out: str = "min_temperature") -> DataFrame:
    """Minimum of ``value`` per key and window.  Idempotent, so copies need no de-dup.

    Rows with a ``reason`` (rejected lines) are ignored inside the aggregate
    rather than filtered before it, which would re-run the parse.
    """
    if "reason" in rows.columns:
        rows = rows.withColumn(value, F.when(F.col("reason").isNull(), F.col(value)))
    expanded = expand_windows(rows.select(key, time, value), time, size, slide, start, end)
    return (expanded.groupBy(key, start, end).agg(F.min(value).alias(out))
            .filter(F.col(out).isNotNull()))


def tumbling_min_arrival(readings: DataFrame, size_ms: int = 15_000) -> DataFrame:
    """Lowest temperature per sensor per tumbling window of arrival time (ms bounds)."""
    return windowed_min(readings, "arrival_ms", size_ms, size_ms,
                        start="window_start_ms", end="window_end_ms")


def sliding_min_arrival(readings: DataFrame, size_ms: int = 15_000,
                        slide_ms: int = 5_000) -> DataFrame:
    """Lowest temperature per sensor per sliding window of arrival time (ms bounds)."""
    return windowed_min(readings, "arrival_ms", size_ms, slide_ms,
                        start="window_start_ms", end="window_end_ms")


def event_time_sliding_min(readings: DataFrame, size_s: int = 15, slide_s: int = 5) -> DataFrame:
    """Lowest temperature per sensor per event-time window, counting every reading."""
    return windowed_min(readings, "timestamp", size_s, slide_s)


def arrival_summary(rows: DataFrame, size_ms: int = 15_000, slide_ms: int = 5_000) -> DataFrame:
    """Count, maximum, mean, first and last temperature per sensor and arrival-time window.

    Copies of a reading count once, and rejected lines (``reason`` set) not at all.  First and last follow ``seq``.

    Readings are dealt out to tasks by ``seq``, a bounded number to each, so that a task's memory does not grow
    with the feed.  Each task sums up its readings in panes, the stretches between two window bounds, and only
    panes are repeated for the windows that share them: a hot sensor costs one row per window and task.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.select("seq").count() / ROWS_PER_TASK))
    pane = F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(math.gcd(size_ms, slide_ms)))
    dealt = rows.withColumn("task", F.pmod(F.xxhash64("seq"), F.lit(tasks)).cast("int")).repartitionById(tasks, F.col("task"))
    panes = (drop_rejected(dealt.dropDuplicates(["task", "seq"])).groupBy("task", "id", pane.alias("pane_ms"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("temperature").alias("most"), F.sum("temperature").alias("total"),
                  F.min("seq").alias("first_seq"), F.min_by("temperature", "seq").alias("first"),
                  F.max("seq").alias("last_seq"), F.max_by("temperature", "seq").alias("last")))
    return (expand_windows(panes, "pane_ms", size_ms, slide_ms, "window_start_ms", "window_end_ms")
            .repartition(tasks, "id", "window_start_ms")
            .groupBy("id", "window_start_ms", "window_end_ms")
            .agg(F.sum("n").alias("readings"),
                 F.max("most").alias("max_temperature"),
                 (F.sum("total") / F.sum("n")).alias("avg_temperature"),
                 F.min_by("first", "first_seq").alias("first_temperature"),
                 F.max_by("last", "last_seq").alias("last_temperature")))


def arrival_reduce(readings: DataFrame, reducer: Callable[[float, float], float],
                   size_ms: int = 15_000, slide_ms: int = 5_000) -> DataFrame:
    """Fold each sensor's window of arrival time with ``reducer``, in ``seq`` order.

    The fold starts from the window's first temperature; a single reading passes unchanged.  The
    reducer may be any function of two numbers, so partial results cannot be combined: the rows of a
    window are sorted by Spark and streamed through one task, which holds one running value at a time.
    """
    keys = ["id", "window_start_ms", "window_end_ms"]
    expanded = expand_windows(readings.select("seq", "id", "arrival_ms", "temperature"), "arrival_ms",
                              size_ms, slide_ms, "window_start_ms", "window_end_ms")
    ordered = (expanded.select(*keys, "seq", "temperature").repartition(*keys)
               .sortWithinPartitions(*keys, "seq"))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, value = None, None
        for batch in batches:
            done = []
            for *key, temperature in zip(*(batch[c].tolist() for c in [*keys, "temperature"])):
                if key == current:
                    value = reducer(value, temperature)
                    continue
                if current is not None:
                    done.append((*current, value))
                current, value = key, temperature
            yield pd.DataFrame(done, columns=[*keys, "temperature"])
        if current is not None:
            yield pd.DataFrame([(*current, value)], columns=[*keys, "temperature"])

    return ordered.mapInPandas(
        fold, "id string, window_start_ms long, window_end_ms long, temperature double")
