"""Streaming jobs: source -> operator -> restart-safe sink.

Each ``*_job`` function returns an unstarted ``DataStreamWriter`` with its
checkpoint location set; callers choose the trigger (a processing-time
interval for a live feed, ``availableNow`` to drain a landing folder).
``run_until_drained`` starts a writer with ``availableNow`` and waits for it.
Output locations are arguments; results are read back with the matching
``*_result`` helpers.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from sensorflow.operators import exports, ingest, words
from sensorflow.operators.sequence import keyed_sequence, plan_layout
from sensorflow.operators.watermarks import bounded_candidate
from sensorflow.sinks.jdbc import upsert_latest
from sensorflow.sinks.staged import StagingStore, publish_batch
from sensorflow.sinks.topic import publish
from sensorflow.sources.text_files import numbered
from sensorflow.streaming import keyed, windows
from sensorflow.streaming.process import RiseAndSilence, SensorFunction, process_by_sensor
from sensorflow.streaming.sinks import BatchFiles, UpsertTable, Versions, batch_path
from sensorflow.streaming.sources import stream_readings

READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("arrival_ms", T.LongType()),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
TOPIC_READINGS_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("id", T.StringType()), T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("record_ms", T.LongType()),
])
TOPIC_REJECTS_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value_text", T.StringType()), T.StructField("reason", T.StringType()),
])
MESSAGES_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
])
LATEST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.LongType()), T.StructField("temperature", T.DoubleType()),
])
ECHO_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("channel", T.StringType()),
    T.StructField("line", T.StringType()),
])
RUNNING_WORDS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
])


def run_until_drained(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop; raise if the query failed or ``timeout_s`` passed."""
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _file_sink(df: DataFrame, output: str, checkpoint: str, partition_by: list[str] | None = None
               ) -> DataStreamWriter:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def _foreach(df: DataFrame, fn, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    return (df.writeStream.outputMode(mode).foreachBatch(fn)
            .option("checkpointLocation", checkpoint))


def read_output(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Rows written so far by a file-sink job (only committed files are read)."""
    return spark.read.schema(schema).parquet(output).select(*schema.fieldNames())


# ---- typed ingest -----------------------------------------------------------

class _IngestBatch:
    def __init__(self, out_root: str, fail_fast: bool):
        self.readings = BatchFiles(os.path.join(out_root, "readings"))
        self.rejects = BatchFiles(os.path.join(out_root, "rejects"))
        self.fail_fast = fail_fast

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parsed_feed(batch.filter(F.col("line_id").isNotNull())).persist()
        try:
            if self.fail_fast:
                self.readings.write(ingest.fail_fast(parsed), batch_id)
                return
            self.readings.write(ingest.accepted(parsed), batch_id)
            self.rejects.write(parsed.filter(F.col("reason").isNotNull())
                               .select(F.col("seq").alias("line_id"), "line", "reason"), batch_id)
        finally:
            parsed.unpersist()


def ingest_job(lines: DataFrame, out_root: str, checkpoint: str, fail_fast: bool = False,
               dedupe_horizon: str | None = None) -> DataStreamWriter:
    """Typed readings and quarantined lines from a feed stream.

    Every ``line_id`` seen is remembered, so a copy is dropped however late it comes.  A feed whose lines
    are never delivered later than ``dedupe_horizon`` behind the newest can name it to bound that state;
    lines that come later still are then lost.
    """
    if dedupe_horizon is None:
        deduped = lines.dropDuplicates(["line_id"])
    else:
        deduped = (lines.withWatermark("arrived_at", dedupe_horizon)
                   .dropDuplicatesWithinWatermark(["line_id"]))
    return _foreach(deduped, _IngestBatch(out_root, fail_fast), checkpoint)


def ingest_result(spark: SparkSession, out_root: str) -> tuple[DataFrame, DataFrame]:
    readings = BatchFiles(os.path.join(out_root, "readings")).read(spark, READINGS_SCHEMA)
    rejects = BatchFiles(os.path.join(out_root, "rejects")).read(spark, REJECTS_SCHEMA)
    return readings, rejects


class _TextFeedBatch:
    """Number and stamp bare lines, then route them as typed ingest does."""

    def __init__(self, out_root: str):
        self.lines = BatchFiles(os.path.join(out_root, "lines"))
        self.readings = BatchFiles(os.path.join(out_root, "readings"))
        self.rejects = BatchFiles(os.path.join(out_root, "rejects"))
        self.progress = Versions(os.path.join(out_root, "progress"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.progress.latest(spark, batch_id)
        seq, received = 0, 0
        if before is not None:
            seq, received = spark.read.parquet(self.progress.path(before)).first()
        # A clock set back between batches must not make later lines arrive earlier.
        received = max(received, int(time.time() * 1000))
        # Saved once, so that every reader below sees the same numbers.
        self.lines.write(numbered(batch, seq + 1), batch_id)
        kept = spark.read.parquet(batch_path(self.lines.root, batch_id))
        stamped = kept.select(F.col("seq").alias("line_id"), F.col("value").alias("line"),
                              F.timestamp_millis(F.lit(received)).alias("arrived_at"))
        parsed = ingest.parsed_feed(stamped)
        self.readings.write(ingest.accepted(parsed), batch_id)
        self.rejects.write(parsed.filter(F.col("reason").isNotNull())
                           .select(F.col("seq").alias("line_id"), "line", "reason"), batch_id)
        newest = kept.agg(F.coalesce(F.max("seq"), F.lit(seq)).alias("seq"), F.lit(received).alias("received"))
        newest.write.mode("overwrite").parquet(self.progress.path(batch_id))
        self.progress.written(spark, batch_id)


def text_feed_job(lines: DataFrame, out_root: str, checkpoint: str) -> DataStreamWriter:
    """Typed readings and quarantined lines from a feed of bare text lines (``sources.raw_line_stream``).

    Lines carry no id or time: they are numbered in feed order (the files of a batch by name) and stamped
    with the time at which their batch was received.  Copies cannot be told from new lines and all count.
    The numbered lines are kept under ``lines``.  ``ingest_result`` reads what was written.
    """
    return _foreach(lines, _TextFeedBatch(out_root), checkpoint)


def line_echo_job(lines: DataFrame, output: str, checkpoint: str, channel: str = "stream1"
                  ) -> DataStreamWriter:
    """Every raw feed row, copies included, on a labelled channel (``seq, channel, line``)."""
    echoed = (lines.filter(F.col("line_id").isNotNull())
              .select(F.col("line_id").alias("seq"), F.lit(channel).alias("channel"), "line"))
    return _file_sink(echoed, output, checkpoint)


# ---- topic ------------------------------------------------------------------

class _TopicBatch:
    def __init__(self, out_root: str):
        self.readings = BatchFiles(os.path.join(out_root, "readings"))
        self.rejects = BatchFiles(os.path.join(out_root, "rejects"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parsed_topic(batch).persist()
        try:
            self.readings.write(parsed.filter(F.col("reason").isNull())
                                .select(*TOPIC_READINGS_SCHEMA.fieldNames()), batch_id)
            self.rejects.write(parsed.filter(F.col("reason").isNotNull())
                               .select(*TOPIC_REJECTS_SCHEMA.fieldNames()), batch_id)
        finally:
            parsed.unpersist()


def topic_ingest_job(records: DataFrame, out_root: str, checkpoint: str) -> DataStreamWriter:
    """Typed readings and quarantined records from a topic stream, keyed by position."""
    return _foreach(records, _TopicBatch(out_root), checkpoint)


class _ReformatBatch:
    def __init__(self, out_root: str, bootstrap: str | None, topic: str):
        self.messages = BatchFiles(os.path.join(out_root, "messages"))
        self.log = BatchFiles(os.path.join(out_root, "log"))
        self.rejects = BatchFiles(os.path.join(out_root, "rejects"))
        self.bootstrap = bootstrap
        self.topic = topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parsed_topic(batch).persist()
        try:
            self.log.write(parsed.select(F.lit("raw").alias("channel"), "partition", "offset",
                                         "value_text"), batch_id)
            self.rejects.write(parsed.filter(F.col("reason").isNotNull())
                               .select(*TOPIC_REJECTS_SCHEMA.fieldNames()), batch_id)
            good = parsed.filter(F.col("reason").isNull())
            messages = exports.with_message(good).select("partition", "offset", "value")
            self.messages.write(messages, batch_id)
            if self.bootstrap:
                publish(messages, self.bootstrap, self.topic)
        finally:
            parsed.unpersist()


def topic_reformat_job(records: DataFrame, out_root: str, checkpoint: str,
                       bootstrap: str | None = None, topic: str = "sinktest") -> DataStreamWriter:
    """Record-style messages for topic ``sinktest`` (no key), a raw-value log and rejects.

    Messages are always kept under ``out_root``; with ``bootstrap`` they are
    also published.  A retried batch may publish a message twice (the topic
    sink is at-least-once); the kept copy is overwritten per batch.
    """
    return _foreach(records, _ReformatBatch(out_root, bootstrap, topic), checkpoint)


# ---- keyed per-reading operators --------------------------------------------

def running_sum_job(lines: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    return _file_sink(keyed.running_sums(stream_readings(lines)), output, checkpoint)


def rolling_reduce_job(lines: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    return _file_sink(keyed.rolling_reduces(stream_readings(lines)), output, checkpoint)


def count_tumbling_job(lines: DataFrame, output: str, checkpoint: str, size: int = 5) -> DataStreamWriter:
    return _file_sink(keyed.count_windows(stream_readings(lines), size, size, True), output, checkpoint)


def count_sliding_job(lines: DataFrame, output: str, checkpoint: str, size: int = 5,
                      slide: int = 2) -> DataStreamWriter:
    return _file_sink(keyed.count_windows(stream_readings(lines), size, slide, False), output, checkpoint)


def rising_alerts_job(lines: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    return _file_sink(keyed.deadline_alerts(stream_readings(lines)), output, checkpoint)


def alert_deadlines_job(lines: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    return _file_sink(keyed.deadline_traces(stream_readings(lines)), output, checkpoint)


def monitoring_job(lines: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Main, side and alert channels from one read of the feed, partitioned by channel."""
    return _file_sink(keyed.monitoring(stream_readings(lines)), output, checkpoint, ["channel"])


def sensor_function_job(lines: DataFrame, output: str, checkpoint: str,
                        function: SensorFunction | None = None) -> DataStreamWriter:
    """What a function of the caller's own yields per sensor; by default alarms on rises and on silence."""
    return _file_sink(process_by_sensor(stream_readings(lines), function or RiseAndSilence()), output, checkpoint)


# ---- keyed tables kept current --------------------------------------------------

def latest_temperature_job(lines: DataFrame, table_root: str, checkpoint: str) -> DataStreamWriter:
    """Last arrived reading per sensor, upserted into a table each batch."""
    readings = stream_readings(lines).filter(~F.col("tick"))
    packed = F.struct("seq", "timestamp", "temperature")
    latest = (readings.groupBy("id").agg(F.max_by(packed, F.col("seq")).alias("r"))
              .select("id", "r.seq", "r.timestamp", "r.temperature"))
    return _foreach(latest, UpsertTable(table_root, ["id"]), checkpoint, mode="update")


def latest_temperature_result(spark: SparkSession, table_root: str) -> DataFrame:
    return UpsertTable(table_root, ["id"]).current(spark, LATEST_SCHEMA)


class _StoreBatch:
    """Bring a batch's new last temperatures and its documents into the stores."""

    def __init__(self, root: str, url: str | None, target: str, properties: dict | None, hashes, index):
        self.newest = UpsertTable(os.path.join(root, "newest"), ["id"])
        self.job, self.url, self.target, self.properties = root, url, target, properties
        self.hashes, self.index = hashes, index

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = batch.filter(~F.col("tick")).drop("tick").dropDuplicates(["seq"]).persist()
        try:
            # A copy of an old line may come after newer ones and must not bring its temperature back.
            before = self.newest.current(spark, LATEST_SCHEMA, before=batch_id).select("id", F.col("seq").alias("held"))
            latest = exports.latest_per_key(readings).join(before, "id", "left").filter("held is null or seq > held")
            self.newest(latest.select(*LATEST_SCHEMA.fieldNames()), batch_id)
            changed = spark.read.schema(LATEST_SCHEMA).parquet(batch_path(self.newest.changes, batch_id))
            if self.url:
                upsert_latest(changed, self.url, self.target, self.properties, job=self.job, batch_id=batch_id)
            if self.hashes:
                publish_batch(exports.hash_fields(changed), self.hashes, batch_id)
            if self.index:
                publish_batch(exports.documents(readings), self.index, batch_id)
        finally:
            readings.unpersist()


def store_sync_job(lines: DataFrame, root: str, checkpoint: str, url: str | None = None, target: str = "temperatures",
                   properties: dict | None = None, hashes: Callable[[], StagingStore] | None = None,
                   index: Callable[[], StagingStore] | None = None) -> DataStreamWriter:
    """Keep a relational table, a key-value hash and a search index current from one read of the feed.

    Each store is optional.  ``url`` names the database; ``hashes`` and ``index`` connect to the others.  The
    table and the hash hold every sensor's last temperature, the index one document per reading with ``seq`` as
    its id.  A batch appears in a store as a whole, and one sent again, even after later ones, changes nothing.
    ``root`` is a folder for the job's own notes, and names the job in the database.
    """
    return _foreach(stream_readings(lines), _StoreBatch(root, url, target, properties, hashes, index), checkpoint)


# ---- windows ------------------------------------------------------------------

def arrival_window_job(lines: DataFrame, output: str, checkpoint: str, size_ms: int = 15_000,
                       slide_ms: int | None = None) -> DataStreamWriter:
    agg = windows.arrival_window_min(stream_readings(lines), size_ms, slide_ms or size_ms)
    return _file_sink(agg, output, checkpoint)


def native_watermark_job(lines: DataFrame, output: str, checkpoint: str,
                         delay: str = "1 second") -> DataStreamWriter:
    return _file_sink(windows.native_event_time_min(stream_readings(lines), delay), output, checkpoint)


def exact_watermark_job(lines: DataFrame, state_root: str, output: str, checkpoint: str,
                        delay_ms: int = 1000) -> tuple[DataStreamWriter, windows.ExactWatermarkMin]:
    body = windows.ExactWatermarkMin(state_root, output, bounded_candidate(delay_ms))
    return _foreach(stream_readings(lines), body, checkpoint), body


# ---- words --------------------------------------------------------------------

class _RunningWordsBatch:
    """Number each word's occurrences in the batch and add its total from earlier batches."""

    def __init__(self, out_root: str):
        self.counts = BatchFiles(os.path.join(out_root, "counts"))
        self.totals = UpsertTable(os.path.join(out_root, "totals"), ["word"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tokens = words.tokenize(batch).filter(F.col("word") != "").persist()
        try:
            placed = keyed_sequence(tokens, plan_layout(tokens, seq="line_id", key="word"), key="word",
                                    order=("line_id", "position"), seq="line_id", value=None, time=None,
                                    dedupe=False)
            before = (self.totals.current(spark, TOTALS_SCHEMA, before=batch_id)
                      .withColumnRenamed("count", "before"))
            counted = (placed.join(before, "word", "left")
                       .withColumn("count", F.col("n") + F.coalesce("before", F.lit(0))))
            self.counts.write(counted.select(*RUNNING_WORDS_SCHEMA.fieldNames()), batch_id)
        finally:
            tokens.unpersist()
        written = spark.read.schema(RUNNING_WORDS_SCHEMA).parquet(batch_path(self.counts.root, batch_id))
        self.totals(written.groupBy("word").agg(F.max("count").alias("count")), batch_id)


def running_word_count_job(lines: DataFrame, out_root: str, checkpoint: str) -> DataStreamWriter:
    """Count so far for each non-empty word occurrence, in line order."""
    return _foreach(lines.filter(F.col("line_id").isNotNull()), _RunningWordsBatch(out_root), checkpoint)


def running_word_count_result(spark: SparkSession, out_root: str) -> DataFrame:
    return BatchFiles(os.path.join(out_root, "counts")).read(spark, RUNNING_WORDS_SCHEMA)


def word_totals_job(lines: DataFrame, table_root: str, checkpoint: str) -> DataStreamWriter:
    totals = words.word_count(lines.filter(F.col("line_id").isNotNull()), drop_empty=True)
    return _foreach(totals, UpsertTable(table_root, ["word"]), checkpoint, mode="update")


def word_totals_result(spark: SparkSession, table_root: str) -> DataFrame:
    return UpsertTable(table_root, ["word"]).current(spark, TOTALS_SCHEMA)
