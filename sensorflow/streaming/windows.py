"""Streaming time windows.

Arrival-time windows use Structured Streaming's own windowed aggregation with
a zero-delay watermark on the arrival clock: arrivals never decrease, so no
reading is late, and append mode emits each window once when it closes.

The event-time minimum with the feed's exact lateness rule (one watermark for
all sensors, advanced after every reading) cannot use ``withWatermark``, which
advances only between micro-batches and is therefore more lenient.  It runs in
``foreachBatch`` instead: each batch computes per-reading watermarks starting
from the stored one, drops late (reading, window) pairs, folds the rest into
the stored open windows, emits the windows the new watermark closes and
stores the new state under the batch id, so a retried batch starts from the
same state and writes the same output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow import storage
from sensorflow.operators.sequence import global_running_max, plan_layout
from sensorflow.operators.watermarks import WATERMARK, window_pairs
from sensorflow.streaming.sinks import Versions
from sensorflow.streaming.sources import after_watermark_drop_ticks

WINDOW_MS_OUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()), T.StructField("min_temperature", T.DoubleType()),
])
WINDOW_S_OUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()), T.StructField("min_temperature", T.DoubleType()),
])


def arrival_window_min(readings: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Lowest temperature per sensor per arrival-time window, emitted once when closed."""
    clocked = (readings.withColumn("__arrival", F.timestamp_millis(F.col("arrival_ms")))
               .withWatermark("__arrival", "0 seconds")
               .filter(after_watermark_drop_ticks("__arrival")))
    win = F.window("__arrival", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    return (clocked.groupBy(F.col("id"), win.alias("w"))
            .agg(F.min("temperature").alias("min_temperature"))
            .select("id", F.unix_millis(F.col("w.start")).alias("window_start_ms"),
                    F.unix_millis(F.col("w.end")).alias("window_end_ms"), "min_temperature"))


def native_event_time_min(readings: DataFrame, delay: str = "1 second", size_s: int = 15,
                          slide_s: int = 5) -> DataFrame:
    """Event-time sliding minimum with the streaming engine's own watermark.

    Late readings are dropped by Spark's rule: the watermark used in a batch is
    the previous batch's maximum event time minus ``delay``.  Clock ticks carry
    their arrival time as event time so that the end of input closes windows.
    """
    event = F.coalesce(F.timestamp_seconds(F.col("timestamp")),
                       F.timestamp_millis(F.col("arrival_ms")))
    stamped = (readings.withColumn("__event", event)
               .withWatermark("__event", delay)
               .filter(after_watermark_drop_ticks("__event")))
    win = F.window("__event", f"{size_s} seconds", f"{slide_s} seconds")
    return (stamped.groupBy(F.col("id"), win.alias("w"))
            .agg(F.min("temperature").alias("min_temperature"))
            .select("id", F.unix_seconds(F.col("w.start")).alias("window_start"),
                    F.unix_seconds(F.col("w.end")).alias("window_end"), "min_temperature"))


class ExactWatermarkMin:
    """``foreachBatch`` body for the exact-lateness sliding event-time minimum."""

    OPEN_SCHEMA = WINDOW_S_OUT

    def __init__(self, state_root: str, output_root: str, candidate: Column,
                 size_s: int = 15, slide_s: int = 5):
        self.states = Versions(state_root)
        self.output_root = output_root
        self.candidate = candidate
        self.size_s = size_s
        self.slide_s = slide_s

    def _previous(self, spark, batch_id: int):
        version = self.states.latest(spark, batch_id, marker="wm")
        if version is None:
            return None, spark.createDataFrame([], self.OPEN_SCHEMA)
        path = self.states.path(version)
        wm = spark.read.parquet(os.path.join(path, "wm")).first()["wm"]
        return wm, spark.read.schema(self.OPEN_SCHEMA).parquet(os.path.join(path, "open"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_wm, open_windows = self._previous(spark, batch_id)
        batch = batch.persist()
        try:
            self._process(spark, batch, batch_id, prev_wm, open_windows)
        finally:
            batch.unpersist()

    def _process(self, spark, batch, batch_id, prev_wm, open_windows):
        readings = batch.filter(~F.col("tick")).drop("tick").dropDuplicates(["seq"])
        # A tick advances the watermark to its own time, as a reading of that moment would.
        seen = batch.agg(F.max(F.when(~F.col("tick"), self.candidate)).alias("newest"),
                         F.max(F.when(F.col("tick"), F.col("arrival_ms"))).alias("tick")).first()
        layout = plan_layout(readings, min_buckets=1)
        marked = global_running_max(readings, layout, self.candidate, out=WATERMARK, dedupe=False,
                                    checkpoint=False)
        if prev_wm is not None:
            marked = marked.withColumn(WATERMARK, F.greatest(F.col(WATERMARK), F.lit(prev_wm)))
        fresh = (window_pairs(marked.select("id", "timestamp", "temperature", WATERMARK),
                              self.size_s, self.slide_s)
                 .filter(~F.col("late"))
                 .groupBy("id", "window_start", "window_end")
                 .agg(F.min("temperature").alias("min_temperature")))
        merged = (open_windows.unionByName(fresh)
                  .groupBy("id", "window_start", "window_end")
                  .agg(F.min("min_temperature").alias("min_temperature")))
        new_wm = max([w for w in (prev_wm, seen["newest"], seen["tick"]) if w is not None], default=None)
        if new_wm is None:
            closed_flag = F.lit(False)
        else:
            closed_flag = F.col("window_end") <= (new_wm + 1) // 1000
        merged = merged.withColumn("__closed", closed_flag).persist()
        try:
            (merged.filter(F.col("__closed")).drop("__closed")
             .write.mode("overwrite").parquet(os.path.join(self.output_root, f"batch={batch_id}")))
            state = self.states.path(batch_id)
            (merged.filter(~F.col("__closed")).drop("__closed")
             .write.mode("overwrite").parquet(os.path.join(state, "open")))
            (spark.createDataFrame([(new_wm,)], "wm long")
             .write.mode("overwrite").parquet(os.path.join(state, "wm")))
            self.states.written(spark, batch_id)
        finally:
            merged.unpersist()

    def result(self, spark) -> DataFrame:
        if not storage.child_names(spark, self.output_root):
            return spark.createDataFrame([], WINDOW_S_OUT)
        return spark.read.schema(WINDOW_S_OUT).parquet(self.output_root).select(*WINDOW_S_OUT.fieldNames())
