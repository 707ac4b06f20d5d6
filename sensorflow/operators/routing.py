"""Filtering, splitting, merging and side outputs over readings.

All of these are single projections or filters, so they stay inside one
whole-stage-codegen span and never shuffle.  A side output is produced from
the same scan as the main output: each row is expanded into its channels with
one ``explode`` instead of a union of two scans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

HIGH = "high"
LOW = "low"
WARNING_STATUS = "high temperature warning"
HEALTHY_STATUS = "healthy"
FREEZING_MESSAGE = "Freezing warning"
MAIN = "main"
SIDE = "side"


def prefix_filter(readings: DataFrame, prefix: str = "sensor_1") -> DataFrame:
    """Readings whose id starts with ``prefix`` (code-point comparison, case sensitive)."""
    return readings.filter(F.col("id").startswith(prefix))


def route_column(value: Column, threshold: float = 30.0) -> Column:
    """``'high'`` when value > threshold, else ``'low'``."""
    return F.when(value > F.lit(threshold), F.lit(HIGH)).otherwise(F.lit(LOW))


def split_by_threshold(readings: DataFrame, threshold: float = 30.0,
                       value: str = "temperature") -> DataFrame:
    """Tag each row with ``route``."""
    return readings.withColumn("route", route_column(F.col(value), threshold))


def select_route(tagged: DataFrame, route: str) -> DataFrame:
    """One branch of a split, without the tag."""
    return tagged.filter(F.col("route") == route).drop("route")


def connect_comap(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Union of the two branches with differing shapes, as one projection.

    High rows keep their temperature with a warning status; low rows carry a
    null temperature and the healthy status.  Nothing is matched across
    branches, so this is a tagged projection of one scan, not a join.
    """
    high = F.col("temperature") > F.lit(threshold)
    return readings.select(
        "seq", "id",
        F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, F.lit(WARNING_STATUS)).otherwise(F.lit(HEALTHY_STATUS)).alias("status"),
    )


# Per output, the condition that sends a row there and the columns that it emits.
Rules = Mapping[str, tuple[Column, Mapping[str, Column]]]


def route(rows: DataFrame, rules: Rules, tag: str = "output") -> DataFrame:
    """Send each row to every output whose condition it meets, in one pass over the input.

    The result has the output's name in ``tag`` and the columns of all outputs in order of first
    appearance, null where an output lacks one.  Columns that outputs share must have one type.
    """
    types: dict[str, DataType] = {}
    for name, (_, columns) in rules.items():
        for field in rows.select(*[c.alias(n) for n, c in columns.items()]).schema:
            if types.setdefault(field.name, field.dataType) != field.dataType:
                raise ValueError(f"column {field.name} of output {name} is {field.dataType}, "
                                 f"but {types[field.name]} in another")
    branches = [F.when(condition, F.struct(F.lit(name).alias(tag), *[
        columns.get(n, F.lit(None)).cast(t).alias(n) for n, t in types.items()]))
        for name, (condition, columns) in rules.items()]
    return rows.select(F.inline(F.filter(F.array(*branches), lambda x: x.isNotNull())))


def feed_rules(freezing_below: float = 32.0, high_above: float = 30.0) -> Rules:
    """Outputs for parsed feed lines: readings, cold and hot ones with a warning, and rejected lines."""
    accepted, temperature, seq = F.col("reason").isNull(), F.col("temperature"), {"seq": F.col("seq")}
    return {
        MAIN: (accepted, seq | {"id": F.col("id"), "temperature": temperature}),
        "freezing-warning": (accepted & (temperature < freezing_below), seq | {"text": F.lit(FREEZING_MESSAGE)}),
        HIGH: (accepted & (temperature > high_above),
               seq | {"id": F.col("id"), "temperature": temperature, "text": F.lit(WARNING_STATUS)}),
        "rejected": (~accepted, seq | {"text": F.col("line")}),
    }


def freezing_monitor(readings: DataFrame, threshold: float = 32.0) -> DataFrame:
    """Main and side channels of the freezing monitor from a single pass.

    Every row goes to ``main`` as ``(seq, id, temperature)``; a row below
    ``threshold`` also emits ``(seq, 'Freezing warning')`` on ``side``.
    """
    return route(readings, {
        MAIN: (F.lit(True), {c: F.col(c) for c in ("seq", "id", "temperature")}),
        SIDE: (F.col("temperature") < threshold, {"seq": F.col("seq"), "message": F.lit(FREEZING_MESSAGE)}),
    }, tag="channel")


def freezing_warnings(readings: DataFrame, threshold: float = 32.0) -> DataFrame:
    """Only the side output: ``(seq, id, 'Freezing warning')`` per cold reading."""
    return (readings.filter(F.col("temperature") < F.lit(threshold))
            .select("seq", "id", F.lit(FREEZING_MESSAGE).alias("message")))


def labelled(df: DataFrame, channel: str) -> DataFrame:
    """Attach a constant output-channel label."""
    return df.select(F.lit(channel).alias("channel"), *df.columns)
