"""Rolling per-sensor operators in arrival order, plus count windows.

All of them derive from the per-key positions of
``sensorflow.operators.sequence.keyed_sequence`` (position ``n``, running sum,
previous value, first timestamp), which is computed in two levels so that a hot
sensor is spread over many tasks.  Count windows then become plain grouped
aggregates on ``(id, block)``, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.sequence import SeqLayout, keyed_sequence

RISE = "rise"
FALL = "fall"
FLAT = "flat"


def running_sum(readings: DataFrame, layout: SeqLayout, dedupe: bool = True) -> DataFrame:
    """Cumulative temperature per sensor after each reading; timestamp of its first reading."""
    seq = keyed_sequence(readings, layout, dedupe=dedupe)
    return seq.select("seq", "id", F.col("first_time").alias("timestamp"),
                      F.col("run_sum").alias("temperature"))


def rolling_reduce(readings: DataFrame, layout: SeqLayout, step: int = 10,
                   add: float = 20.0, dedupe: bool = True) -> DataFrame:
    """The reduce ``(acc, next) -> (id, acc.timestamp + step, next.temperature + add)``.

    Its closed form: the first reading passes unchanged; reading ``n > 1`` gets
    ``first timestamp + step * (n - 1)`` and its own temperature plus ``add``.  A timestamp beyond 64 bits is null.
    """
    seq = keyed_sequence(readings, layout, dedupe=dedupe)
    first = F.col("n") == 1
    return seq.select(
        "seq", "id",
        F.when(first, F.col("timestamp"))
         .otherwise(F.try_add("first_time", F.lit(step) * (F.col("n") - 1))).alias("timestamp"),
        F.when(first, F.col("temperature"))
         .otherwise(F.col("temperature") + F.lit(add)).alias("temperature"))


def direction_column(value: str = "temperature", prev: str = "prev_temperature"):
    return (F.when(F.col(value) > F.col(prev), F.lit(RISE))
            .when(F.col(value) < F.col(prev), F.lit(FALL))
            .otherwise(F.lit(FLAT)))


def temperature_direction(readings: DataFrame, layout: SeqLayout, initial: float = 0.0,
                          dedupe: bool = True) -> DataFrame:
    """Each reading against its sensor's previous one (``initial`` before the first)."""
    seq = keyed_sequence(readings, layout, time=None, initial_prev=initial, dedupe=dedupe)
    return (seq.select("seq", "id", "temperature", F.col("prev_value").alias("prev_temperature"))
            .withColumn("direction", direction_column()))


def positions(readings: DataFrame, layout: SeqLayout, dedupe: bool = True) -> DataFrame:
    """``(id, n, temperature)``: each reading's 1-based position within its sensor."""
    seq = keyed_sequence(readings, layout, value=None, time=None, dedupe=dedupe)
    return seq.select("id", "n", "temperature")


def count_tumbling_max(readings: DataFrame, layout: SeqLayout, size: int = 5,
                       dedupe: bool = True) -> DataFrame:
    """Maximum of each full block of ``size`` consecutive readings per sensor."""
    pos = positions(readings, layout, dedupe)
    block = F.floor((F.col("n") - 1) / F.lit(size)).cast("bigint")
    return (pos.groupBy("id", block.alias("__block"))
            .agg(F.max("temperature").alias("max_temperature"), F.count(F.lit(1)).alias("__rows"))
            .filter(F.col("__rows") == size)
            .select("id", ((F.col("__block") + 1) * size).alias("n"), "max_temperature"))


def count_sliding_max(readings: DataFrame, layout: SeqLayout, size: int = 5, slide: int = 2,
                      dedupe: bool = True) -> DataFrame:
    """Every ``slide``-th reading per sensor, the maximum of its last ``min(n, size)`` readings.

    Each reading at position ``n`` belongs to the windows ending at the
    multiples of ``slide`` in ``[n, n + size - 1]``; a window exists only if the
    reading at its end exists.
    """
    pos = positions(readings, layout, dedupe)
    first_end = F.ceil(F.col("n") / F.lit(slide)).cast("bigint") * slide
    ends = F.sequence(first_end, F.col("n") + F.lit(size - 1), F.lit(slide).cast("bigint"))
    expanded = pos.select("id", "n", "temperature", F.explode(ends).alias("__end"))
    return (expanded.groupBy("id", "__end")
            .agg(F.max("temperature").alias("max_temperature"),
                 F.max((F.col("n") == F.col("__end")).cast("int")).alias("__has_end"))
            .filter(F.col("__has_end") == 1)
            .select("id", F.col("__end").alias("n"), "max_temperature"))
