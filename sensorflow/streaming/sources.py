"""Streaming sources: landing folders of feed files, text-line files and topic records.

A *clock tick* is a feed row with a null ``line_id`` and ``line``; it carries
only ``arrived_at``.  Ticks advance event-time watermarks without adding a
reading, which is how a finite replay is closed: ``close_feed`` lands ticks
far enough after the last arrival that every window and timer is due.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.ingest import only, parsed_feed
from sensorflow.sources.tables import FEED_SCHEMA, TEXT_LINES_SCHEMA, TOPIC_SCHEMA
from sensorflow.sources.text_files import with_place

# Far enough after any real arrival to close every window and timer.
END_OF_INPUT = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows landing as Parquet files in ``landing``, oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def text_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines landing as Parquet files (``line_id, path, line_no, arrived_at, line``)."""
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def topic_stream(spark: SparkSession, landing: str | None = None, bootstrap: str | None = None,
                 topic: str = "sensortest", max_per_trigger: int | None = None) -> DataFrame:
    """Topic records, from a message broker (``bootstrap``) or from landed record files.

    Both give the consumer record schema (``key, value, topic, partition,
    offset, timestamp, timestampType``); progress is kept in the query's
    checkpoint, so a restart resumes where it stopped.
    """
    if bootstrap:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap)
                  .option("subscribe", topic)
                  .option("startingOffsets", "latest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select(*TOPIC_SCHEMA.fieldNames())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(landing).filter(F.col("topic") == topic)


def is_tick(line_id: Column | None = None) -> Column:
    """True for clock-tick rows of the feed."""
    return (line_id if line_id is not None else F.col("line_id")).isNull()


def stream_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of a feed stream plus ticks: reading columns and ``tick``.

    Ticks keep their arrival time and null reading fields; redelivered copies
    are still present (stateful operators skip a ``seq`` they have seen).
    """
    parsed = parsed_feed(lines).withColumn("tick", F.col("seq").isNull())
    return (only(parsed, F.col("tick") | F.col("reason").isNull())
            .select("seq", "id", "timestamp", "temperature", "arrival_ms", "tick"))


def land(df: DataFrame, landing: str, files: int = 1, order: str | None = None) -> None:
    """Append ``df`` to a landing folder (picked up after older files).

    With ``order``, rows are spread over up to ``files`` files by ranges of that column.
    """
    parts = df.coalesce(1) if order is None else df.repartitionByRange(files, order)
    parts.write.mode("append").parquet(landing)


def raw_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Lines of text files landing in ``landing``, with the place of each: ``path, block_start, value``.

    Only a line feed ends a line.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_place(reader.text(landing))


def close_feed(spark: SparkSession, landing: str, at: dt.datetime = END_OF_INPUT) -> None:
    """Land clock ticks in ``landing`` to mark the end of a finite feed.

    Structured Streaming applies a watermark in the micro-batch *after* the one
    that advanced it, so two ticks land as two files: the first moves the
    watermark past every window and timer, the second (a later batch when the
    source reads one file per trigger) runs under it and flushes them.
    """
    tick = spark.createDataFrame([(None, at, None, None)], FEED_SCHEMA)
    land(tick, landing)
    land(tick, landing)


def after_watermark_drop_ticks(event_time: str) -> Column:
    """Filter predicate that drops ticks *after* a ``withWatermark`` on ``event_time``.

    The optimizer pushes filters below the watermark unless they reference
    its event-time column; a tick filtered out below the watermark would never
    advance it.  Tying the predicate to ``event_time`` keeps it above.
    """
    return F.when(F.col(event_time).isNotNull(), ~F.col("tick"))
