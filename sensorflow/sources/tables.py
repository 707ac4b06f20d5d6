"""Batch readers for the stored inputs.

Each input has a fixed schema so that a scan never infers types and Catalyst
can prune columns and push filters into the Parquet reader.

* feed (``reading_lines``): one row per delivered text line of the sensor feed;
  ascending ``line_id`` is arrival order, a redelivered line repeats its row.
* topic (``sensor_topic``): records of a message topic as a consumer returns
  them (``key``/``value`` bytes plus topic position and record time).
* text lines (``text_lines``): lines of landed text files for word counts.
* ``temperatures`` / ``hash_entries``: current contents of the relational and
  key-value upsert targets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TEMPERATURES_SCHEMA = T.StructType([
    T.StructField("sensor", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

HASH_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "reading_lines": FEED_SCHEMA,
    "sensor_topic": TOPIC_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "temperatures": TEMPERATURES_SCHEMA,
    "hash_entries": HASH_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
