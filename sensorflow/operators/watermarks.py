"""Event-time watermarks replayed exactly, and late-data handling.

One watermark serves the whole feed: when a reading arrives, the watermark in
force is the largest *candidate* over all earlier readings (lower ``seq``), or
null before the first candidate.  Policies differ only in the candidate:

* bounded out-of-orderness by ``delay_ms``: ``timestamp * 1000 - delay_ms``;
* ascending timestamps: the same with a 1 ms delay;
* punctuated: only readings whose id equals a marker carry a candidate.

A reading is dropped from an event-time window ``[s, e)`` (seconds) when the
watermark is not null and ``e * 1000 - 1 <= watermark``; it still counts in its
other windows.  Timestamps whose milliseconds leave the 64-bit range count as the
nearest ones that do not.  The running maximum is computed in two levels (see
``sensorflow.operators.sequence.global_running_max``), never in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.sequence import SeqLayout, global_running_max
from sensorflow.operators.windows import expand_windows, window_starts

WATERMARK = "watermark_ms"
# Largest magnitude in seconds whose milliseconds, less any delay up to a day, fit in 64 bits.
MAX_SECONDS = ((1 << 63) - 1) // 1000 - 86_400


def bounded_candidate(delay_ms: int = 1000) -> Column:
    """Candidate of a bounded-out-of-orderness watermark."""
    seconds = F.greatest(F.least(F.col("timestamp"), F.lit(MAX_SECONDS)), F.lit(-MAX_SECONDS))
    return seconds * F.lit(1000) - F.lit(delay_ms)


def ascending_candidate() -> Column:
    """Candidate when timestamps are assumed ascending (1 ms behind the maximum)."""
    return bounded_candidate(1)


def punctuated_candidate(marker: str = "sensor_1", delay_ms: int = 1000) -> Column:
    """Only readings whose id equals ``marker`` advance the watermark."""
    return F.when(F.col("id") == F.lit(marker), bounded_candidate(delay_ms))


def with_watermark(readings: DataFrame, layout: SeqLayout, candidate: Column,
                   dedupe: bool = True) -> DataFrame:
    """Add ``watermark_ms``: the watermark in force when each reading arrived."""
    return global_running_max(readings, layout, candidate, out=WATERMARK, dedupe=dedupe)


def _late(end_s: Column) -> Column:
    # end * 1000 - 1 <= watermark, in whole seconds so that no end overflows.
    closed_until = F.expr(f"({WATERMARK} + 1 - pmod({WATERMARK} + 1, 1000)) div 1000")
    return F.col(WATERMARK).isNotNull() & (end_s <= closed_until)


def window_pairs(marked: DataFrame, size_s: int = 15, slide_s: int = 5) -> DataFrame:
    """Every (reading, event-time window) pair with a ``late`` flag."""
    return (expand_windows(marked, "timestamp", size_s, slide_s)
            .withColumn("late", _late(F.col("window_end"))))


def watermarked_min(marked: DataFrame, size_s: int = 15, slide_s: int = 5) -> DataFrame:
    """Sliding event-time minimum per sensor, leaving late readings out of closed windows."""
    pairs = window_pairs(marked.select("id", "timestamp", "temperature", WATERMARK),
                         size_s, slide_s)
    return (pairs.filter(~F.col("late"))
            .groupBy("id", "window_start", "window_end")
            .agg(F.min("temperature").alias("min_temperature")))


def late_row_windows(marked: DataFrame, size_s: int = 15, slide_s: int = 5) -> DataFrame:
    """The dropped (reading, window) pairs: a late-data side output."""
    pairs = window_pairs(marked.select("seq", "id", "timestamp", WATERMARK), size_s, slide_s)
    return (pairs.filter(F.col("late"))
            .select("seq", "id", "window_start", "window_end", WATERMARK))


def late_for_all(size_s: int = 15, slide_s: int = 5) -> Column:
    """True for readings late for every window containing them."""
    last_start = F.element_at(window_starts(F.col("timestamp"), size_s, slide_s), -1)
    return F.coalesce(_late(last_start + F.lit(size_s)), F.lit(False))


def window_corrections(marked: DataFrame, size_s: int = 15, slide_s: int = 5) -> DataFrame:
    """Windows whose minimum without late readings is missing or differs from that of all readings."""
    pairs = window_pairs(marked.select("id", "timestamp", "temperature", WATERMARK), size_s, slide_s)
    return (pairs.groupBy("id", "window_start", "window_end")
            .agg(F.min(F.when(~F.col("late"), F.col("temperature"))).alias("published_min"),
                 F.min("temperature").alias("corrected_min"),
                 F.count_if("late").alias("late_readings"))
            .filter(~F.col("published_min").eqNullSafe(F.col("corrected_min"))))


def late_readings(marked: DataFrame, size_s: int = 15, slide_s: int = 5) -> DataFrame:
    """Readings late for every window containing them (late for the one ending last)."""
    return (marked.filter(late_for_all(size_s, slide_s))
            .select("seq", "id", "timestamp", "temperature", WATERMARK))


def delay_losses(readings: DataFrame, layout: SeqLayout, delays_ms: list[int], size_s: int = 15,
                 slide_s: int = 5) -> DataFrame:
    """For each watermark delay, how many readings and windows would be lost or wrong.

    All delays share one running maximum of event time: a reading is late for a window under the delays up
    to the time by which that maximum has passed the window's end.  Columns: ``delay_ms, late_pairs,
    late_readings, missing_windows, wrong_windows``.
    """
    marked = global_running_max(readings, layout, F.col("timestamp"), out="newest")
    pairs = expand_windows(marked.select("id", "timestamp", "temperature", "newest"), "timestamp", size_s, slide_s)
    # Milliseconds of the largest timestamps need more than 64 bits.
    passed = (F.col("newest").cast("decimal(20,0)") - F.col("window_end")) * 1000 + 1
    last = F.col("window_start") + slide_s > F.col("timestamp")
    pairs = pairs.select("id", "window_start", "temperature", passed.alias("passed"), last.alias("last"))
    late = [F.coalesce(F.col("passed") >= delay, F.lit(False)) for delay in delays_ms]
    counts = [F.struct(F.count_if(x).alias("pairs"), F.count_if(x & F.col("last")).alias("readings"),
                       F.min(F.when(~x, F.col("temperature"))).alias("published")).alias(f"d{i}") for i, x in enumerate(late)]
    windows = pairs.groupBy("id", "window_start").agg(F.min("temperature").alias("lowest"), *counts)
    sums = [F.struct(
        F.lit(delay).cast("long").alias("delay_ms"), *[F.coalesce(F.sum(f"d{i}.{c}"), F.lit(0)).alias(f"late_{c}") for c in ("pairs", "readings")],
        F.count_if(F.col(f"d{i}.published").isNull()).alias("missing_windows"),
        F.count_if(F.col(f"d{i}.published") > F.col("lowest")).alias("wrong_windows")).alias(f"d{i}")
        for i, delay in enumerate(delays_ms)]
    return windows.agg(*sums).select(F.inline(F.array(*[f"d{i}" for i in range(len(delays_ms))])))
