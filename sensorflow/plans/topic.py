"""Jobs over stored records of the ``sensortest`` message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import exports, ingest
from sensorflow.sources import read_table


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_topic")


def topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.topic_readings(topic_records(spark, folder))


def topic_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.topic_rejects(topic_records(spark, folder))


def topic_reformat(spark: SparkSession, folder: str) -> DataFrame:
    """Messages for topic ``sinktest``: ``(partition, offset, value)`` per accepted record."""
    rows = ingest.topic_readings(topic_records(spark, folder))
    return exports.with_message(rows).select("partition", "offset", "value")
