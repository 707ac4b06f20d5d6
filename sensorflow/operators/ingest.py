"""Typed ingest of the sensor feed and of topic records.

A feed line becomes a reading ``(seq, id, timestamp, temperature, arrival_ms)``
where ``seq`` is the feed's ``line_id`` (arrival order) and ``arrival_ms`` the
arrival time in epoch milliseconds.  Lines that do not parse go to a
quarantine table with the first failure as ``reason``.

Redelivered lines repeat their whole row, so de-duplication on ``seq`` is exact.
It costs a shuffle, and several consumers do not need it: aggregates that are
idempotent under repetition (min, max, last-by-seq) read ``parsed_feed``
directly and ignore rejected rows inside the aggregate; operators that
partition by sensor anyway de-duplicate inside that same exchange (see
``sensorflow.operators.sequence``).

Rejected rows are dropped *after* the de-duplication aggregate: a filter on
``reason`` directly above the parse would be pushed below it and parse every
line twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.parsing import parsed_columns

READING_COLUMNS = ["seq", "id", "timestamp", "temperature", "arrival_ms"]


def parsed_feed(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse every feed row (copies included): reading columns plus ``reason``, ``line`` and those to ``keep``.

    Reading fields are null on rejected rows (``reason`` not null).
    """
    parsed = parsed_columns(
        lines, F.col("line"),
        F.col("line_id").alias("seq"),
        F.unix_millis(F.col("arrived_at")).alias("arrival_ms"),
        F.col("line"), *keep)
    return parsed.select("seq", "id", "timestamp", "temperature", "arrival_ms", "reason", "line", *keep)


def only(parsed: DataFrame, condition: Column) -> DataFrame:
    """The parsed rows that meet ``condition``.

    A plain filter would be pushed below the parse and parse every line a second time; a generator isn't.
    """
    row = F.struct(*parsed.columns, condition.alias("__kept"))
    return parsed.select(F.inline(F.filter(F.array(row), lambda r: r["__kept"]))).drop("__kept")


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted rows of ``parsed_feed`` (copies still present)."""
    return only(parsed.select(*READING_COLUMNS, "reason"), F.col("reason").isNull()).select(*READING_COLUMNS)


def candidate_rows(lines: DataFrame) -> DataFrame:
    """Parsed feed rows, copies and rejects included, with ``reason`` kept.

    The input of operators that de-duplicate or aggregate first and drop
    rejected rows afterwards (see the module notes).
    """
    return parsed_feed(lines).select(*READING_COLUMNS, "reason")


def drop_rejected(rows: DataFrame) -> DataFrame:
    """Drop rows whose ``reason`` is set (no-op when there is no ``reason`` column)."""
    if "reason" not in rows.columns:
        return rows
    return rows.filter(F.col("reason").isNull()).drop("reason")


def readings(lines: DataFrame) -> DataFrame:
    """Typed readings: one row per distinct accepted ``line_id``."""
    deduped = parsed_feed(lines).drop("line").dropDuplicates(["seq"])
    return deduped.filter(F.col("reason").isNull()).select(*READING_COLUMNS)


def rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct rejected ``line_id`` with ``line`` and ``reason``."""
    deduped = parsed_feed(lines).select("seq", "line", "reason").dropDuplicates(["seq"])
    return (deduped.filter(F.col("reason").isNotNull())
            .select(F.col("seq").alias("line_id"), "line", "reason"))


def fail_fast(parsed: DataFrame) -> DataFrame:
    """Readings that stop the job at the first bad line (the strict ingest mode)."""
    # The check is attached to ``seq``, which every output keeps, so column
    # pruning cannot remove it.
    checked = parsed.withColumn(
        "seq",
        F.when(F.col("reason").isNotNull(),
               F.raise_error(F.concat(F.lit("bad sensor line ("), F.col("reason"),
                                      F.lit(") at line_id "), F.col("seq").cast("string"))))
        .otherwise(F.col("seq")))
    return checked.select(*READING_COLUMNS).dropDuplicates(["seq"])


def ingest_feed(lines: DataFrame, readings_path: str, rejects_path: str,
                mode: str = "quarantine") -> None:
    """Write the typed readings table and the quarantine table.

    ``mode="quarantine"`` routes bad lines to ``rejects_path``;
    ``mode="fail_fast"`` raises on the first bad line and writes nothing else.
    The input is parsed once and cached for the two writes.
    """
    parsed = parsed_feed(lines)
    if mode == "fail_fast":
        fail_fast(parsed).write.mode("overwrite").parquet(readings_path)
        return
    if mode != "quarantine":
        raise ValueError(f"unknown ingest mode {mode!r}")
    deduped = parsed.dropDuplicates(["seq"]).persist()
    try:
        (deduped.filter(F.col("reason").isNull()).select(*READING_COLUMNS)
         .write.mode("overwrite").parquet(readings_path))
        (deduped.filter(F.col("reason").isNotNull())
         .select(F.col("seq").alias("line_id"), "line", "reason")
         .write.mode("overwrite").parquet(rejects_path))
    finally:
        deduped.unpersist()


def topic_value_text(value: Column) -> Column:
    """A topic record's value as UTF-8 text; malformed bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parsed_topic(records: DataFrame) -> DataFrame:
    """Parse every topic record's value; null values are rejected as ``null_value``."""
    decoded = records.select(
        "partition", "offset", F.unix_millis(F.col("timestamp")).alias("record_ms"),
        topic_value_text(F.col("value")).alias("value_text"))
    parsed = parsed_columns(decoded, F.col("value_text"), "partition", "offset",
                            "record_ms", "value_text")
    reason = F.when(F.col("value_text").isNull(), F.lit("null_value")).otherwise(F.col("reason"))
    return parsed.select("partition", "offset", "id", "timestamp", "temperature",
                         "record_ms", "value_text", reason.alias("reason"))


def topic_readings(records: DataFrame) -> DataFrame:
    """Typed readings of accepted topic records, keyed by topic position.

    Producer retries are separate records at new offsets and each yields a row.
    """
    return (only(parsed_topic(records), F.col("reason").isNull())
            .select("partition", "offset", "id", "timestamp", "temperature", "record_ms"))


def topic_rejects(records: DataFrame) -> DataFrame:
    """Topic records whose value cannot be typed, with the decoded text and reason."""
    return (only(parsed_topic(records), F.col("reason").isNotNull())
            .select("partition", "offset", "value_text", "reason"))
