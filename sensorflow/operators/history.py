"""One history of all readings, from the feed and from message topics.

Producers write the same reading in different forms and time units, and send a message again when they
miss its acknowledgement.  The history has one form, milliseconds throughout, and each message once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.parsing import parsed_columns, strip_control
from sensorflow.operators.ingest import topic_value_text

HISTORY, QUARANTINE = "history", "quarantine"
HISTORY_COLUMNS = ["source", "position", "id", "event_ms", "temperature", "received_ms"]

# A reading as record text.  With more than three fields, the text is a line like any other.
RECORD_TEXT = r"^SensorReading\(([^,]*,[^,]*,[^,]*)\)\z"
# Timestamps from here on, in the year 5138, are milliseconds.
LEAST_MILLISECONDS = 100_000_000_000
# Offsets of a topic partition that one task compares.
OFFSETS_PER_TASK = 1_000_000


def event_millis(timestamp: Column) -> Column:
    """Event time in milliseconds, from seconds or milliseconds."""
    seconds = timestamp.between(1 - LEAST_MILLISECONDS, LEAST_MILLISECONDS - 1)
    return F.when(seconds, timestamp * 1000).otherwise(timestamp)


def without_retries(records: DataFrame, offsets_per_task: int = OFFSETS_PER_TASK) -> DataFrame:
    """Leave out records with the key and value of the offset before, and copies of one offset.

    A partition of a topic may hold any share of the records, so it is cut into stretches of offsets.
    The last record of a stretch is also sent to the next one, for comparison only.
    """
    offset, stretch = F.col("offset"), F.lit(offsets_per_task)
    cut = records.select("*", F.explode(F.array_distinct(F.array(
        F.floor(offset / stretch), F.floor((offset + 1) / stretch)))).alias("__stretch"))
    in_order = Window.partitionBy("topic", "partition", "__stretch").orderBy("offset")
    before = F.first(F.struct("key", "value")).over(in_order.rangeBetween(-1, -1))
    judged = cut.select("*", before.eqNullSafe(F.struct("key", "value")).alias("__retry"),
                        F.lag("offset").over(in_order).eqNullSafe(offset).alias("__copy"))
    own = F.col("__stretch") == F.floor(offset / stretch)
    return judged.filter(own & ~F.col("__retry") & ~F.col("__copy")).select(*records.columns)


def topic_history(records: DataFrame, offsets_per_task: int = OFFSETS_PER_TASK) -> DataFrame:
    """Topic records as history rows, with ``value_text`` and, for unreadable ones, ``reason``.

    A value is a feed line, record text such as ``SensorReading(s1,1741593831,20.5)``, or a JSON object with
    a string ``id``, an integer ``timestamp`` and a number ``temperature``.
    """
    sent = without_retries(records, offsets_per_task).select(
        F.concat("topic", F.lit("-"), "partition").alias("source"), F.col("offset").alias("position"),
        F.unix_millis("timestamp").alias("received_ms"), topic_value_text(F.col("value")).alias("value_text"))
    bare = sent.withColumn("bare", strip_control(F.col("value_text")))
    keep = ["source", "position", "received_ms", "value_text"]
    lines = parsed_columns(bare, F.regexp_replace("bare", RECORD_TEXT, "$1"), *map(F.col, [*keep, "bare"]))
    document = F.when(F.col("reason").isNotNull() & F.startswith("bare", F.lit("{")), F.try_parse_json("bare"))
    fields = lines.withColumn("document", document).select(
        *keep, "id", "timestamp", "temperature", "reason",
        _typed("id", "string", "STRING").alias("json_id"), _typed("timestamp", "bigint", "BIGINT").alias("json_time"),
        _typed("temperature", "double", "BIGINT|DOUBLE|FLOAT|DECIMAL.*").alias("json_temperature"))
    complete = (F.col("json_id").isNotNull() & F.col("json_time").isNotNull()
                & (F.abs("json_temperature") < F.lit(float("inf"))))
    reason = F.when(F.col("value_text").isNull(), F.lit("null_value")).when(~F.coalesce(complete, F.lit(False)), F.col("reason"))

    def either(column: str, in_json: str) -> Column:
        return F.when(F.col("reason").isNull(), F.col(column)).when(complete, F.col(in_json))

    return fields.select("source", "position", either("id", "json_id").alias("id"),
                         event_millis(either("timestamp", "json_time")).alias("event_ms"),
                         either("temperature", "json_temperature").alias("temperature"),
                         "received_ms", "value_text", reason.alias("reason"))


def _typed(name: str, wanted: str, types: str) -> Column:
    """The field of the JSON ``document`` if it has one of the types, else null."""
    field = F.try_variant_get("document", f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field).rlike(f"^({types})$"), F.try_variant_get("document", f"$.{name}", wanted))


def feed_history(readings: DataFrame) -> DataFrame:
    """Feed readings as history rows."""
    return readings.select(F.lit("feed").alias("source"), F.col("seq").alias("position"), "id",
                           event_millis(F.col("timestamp")).alias("event_ms"), "temperature",
                           F.col("arrival_ms").alias("received_ms"))


def readings_history(readings: DataFrame, records: DataFrame) -> DataFrame:
    """History rows and unreadable topic records, told apart by ``channel``."""
    both = feed_history(readings).unionByName(topic_history(records), allowMissingColumns=True)
    return both.withColumn("channel", F.when(F.col("reason").isNull(), F.lit(HISTORY)).otherwise(F.lit(QUARANTINE)))
