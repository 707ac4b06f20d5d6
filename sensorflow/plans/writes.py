"""Jobs that bring the feed's and the topic's results into the stores that serve them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import exports, history
from sensorflow.plans.feed import index_documents, parsed_readings, readings
from sensorflow.plans.topic import topic_records
from sensorflow.session import work_dir
from sensorflow.sinks import jdbc, keyvalue, labelled, search


def fill_temperatures(spark: SparkSession, folder: str, url: str, target: str = "temperatures",
                      properties: dict | None = None) -> None:
    """Set each sensor's last temperature in a relational table."""
    jdbc.upsert_latest(exports.latest_per_key(parsed_readings(spark, folder)), url, target, properties)


def fill_hash(spark: SparkSession, folder: str, client: Callable) -> None:
    """Set each sensor's last temperature in the key-value store that ``client()`` connects to."""
    latest = exports.latest_per_key(parsed_readings(spark, folder))
    keyvalue.write_hash_fields(exports.hash_fields(latest), client)


def write_documents(spark: SparkSession, folder: str, output: str) -> None:
    """Write one search document per reading as bulk request files."""
    search.write_bulk_files(index_documents(spark, folder), output)


def write_history(spark: SparkSession, folder: str, output: str) -> None:
    """Write all readings of feed and topic to ``output/channel=history``.

    Topic records that can't be read go to ``output/channel=quarantine``, with their text and the reason.
    """
    labelled.write_labelled(history.readings_history(readings(spark, folder), topic_records(spark, folder)), output)


def readings_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history table, written under ``spark.checkpoint.dir`` and read again."""
    output = f"{work_dir(spark, 'history')}/readings"
    write_history(spark, folder, output)
    return spark.read.parquet(output).filter(F.col("channel") == history.HISTORY).select(*history.HISTORY_COLUMNS)
