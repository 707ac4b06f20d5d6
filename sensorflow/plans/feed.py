"""Jobs over the sensor feed (``reading_lines``) and the stored upsert targets.

Each job parses the feed with the typed-ingest rule and works on readings in
arrival order (``seq`` = ``line_id``).  Jobs that only filter or project
de-duplicate redelivered lines with one shuffle on ``seq``; aggregates that
ignore repetition (min, max, last-by-seq) skip that shuffle; order-dependent
jobs de-duplicate inside their ``(id, bucket)`` exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import (
    alerts, exports, ingest, reports, rolling, routing, watermarks, windows,
)
from sensorflow.operators.sequence import SeqLayout, plan_layout
from sensorflow.sources import read_table


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_lines")


def feed_layout(spark: SparkSession, folder: str, rows_per_bucket: int | None = None) -> SeqLayout:
    """Bucket layout of the feed's arrival order, from the ``line_id`` column alone."""
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    return plan_layout(feed_lines(spark, folder).select("line_id"), seq="line_id", **kwargs)


def keyed_layout(spark: SparkSession, folder: str, rows_per_bucket: int | None = None) -> SeqLayout:
    """Bucket layout for per-sensor order, naming the sensors too large for one task."""
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    return plan_layout(parsed_readings(spark, folder), key="id", **kwargs)


def parsed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed feed rows with copies and rejected lines still present (``reason`` set).

    Consumers drop rejected rows after their first aggregate or exchange.
    """
    return ingest.candidate_rows(feed_lines(spark, folder))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings, one per distinct accepted line."""
    return ingest.readings(feed_lines(spark, folder))


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings with copies still present, for jobs that filter before they drop copies.

    The filter then runs beside the scan, and only the rows it keeps are shuffled.
    """
    return ingest.accepted(ingest.parsed_feed(feed_lines(spark, folder)))


def sensor_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder)


def sensor_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rejects(feed_lines(spark, folder))


def labelled_line_echo(spark: SparkSession, folder: str, channel: str = "stream1") -> DataFrame:
    """Every raw feed row, copies included, on a labelled channel."""
    return feed_lines(spark, folder).select(F.col("line_id").alias("seq"),
                                            F.lit(channel).alias("channel"), "line")


def prefix_filter(spark: SparkSession, folder: str, prefix: str = "sensor_1") -> DataFrame:
    rows = routing.prefix_filter(repeated_readings(spark, folder), prefix)
    return rows.select("seq", "id", "timestamp", "temperature").dropDuplicates(["seq"])


def split_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return routing.split_by_threshold(readings(spark, folder).drop("arrival_ms"))


def select_high(spark: SparkSession, folder: str) -> DataFrame:
    tagged = routing.split_by_threshold(repeated_readings(spark, folder).drop("arrival_ms"))
    return routing.select_route(tagged, routing.HIGH).dropDuplicates(["seq"])


def select_low(spark: SparkSession, folder: str) -> DataFrame:
    tagged = routing.split_by_threshold(repeated_readings(spark, folder).drop("arrival_ms"))
    return routing.select_route(tagged, routing.LOW).dropDuplicates(["seq"])


def connect_comap(spark: SparkSession, folder: str) -> DataFrame:
    return routing.connect_comap(readings(spark, folder))


def freezing_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return routing.freezing_monitor(readings(spark, folder))


def feed_routing(spark: SparkSession, folder: str, rules: routing.Rules | None = None) -> DataFrame:
    """Every distinct feed line on each output whose rule it meets, from one read of the feed."""
    lines = ingest.parsed_feed(feed_lines(spark, folder)).dropDuplicates(["seq"])
    return routing.route(lines, rules or routing.feed_rules())


def freezing_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return routing.freezing_warnings(repeated_readings(spark, folder)).dropDuplicates(["seq"])


def reading_messages(spark: SparkSession, folder: str) -> DataFrame:
    return exports.reading_messages(readings(spark, folder))


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    return exports.documents(readings(spark, folder))


def latest_temperature(spark: SparkSession, folder: str) -> DataFrame:
    latest = exports.latest_per_key(parsed_readings(spark, folder))
    return latest.select("id", "seq", "timestamp", "temperature")


def jdbc_temperature_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Final ``temperatures`` table after upserting every reading in arrival order."""
    latest = exports.latest_per_key(parsed_readings(spark, folder))
    return exports.upserted_table(read_table(spark, folder, "temperatures"), latest)


def hash_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Final key-value entries after setting each sensor's last temperature text."""
    latest = exports.latest_per_key(parsed_readings(spark, folder))
    return exports.upserted_hash(read_table(spark, folder, "hash_entries"), latest)


def tumbling_min_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return windows.tumbling_min_arrival(parsed_readings(spark, folder))


def sliding_min_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return windows.sliding_min_arrival(parsed_readings(spark, folder))


def event_time_sliding_min(spark: SparkSession, folder: str) -> DataFrame:
    return windows.event_time_sliding_min(parsed_readings(spark, folder))


def running_temperature_sum(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.running_sum(parsed_readings(spark, folder), keyed_layout(spark, folder))


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_reduce(parsed_readings(spark, folder), keyed_layout(spark, folder))


def temperature_direction(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.temperature_direction(parsed_readings(spark, folder), keyed_layout(spark, folder))


def count_tumbling_max(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.count_tumbling_max(parsed_readings(spark, folder), keyed_layout(spark, folder))


def count_sliding_max(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.count_sliding_max(parsed_readings(spark, folder), keyed_layout(spark, folder))


def _marked(spark: SparkSession, folder: str, candidate) -> DataFrame:
    return watermarks.with_watermark(parsed_readings(spark, folder),
                                     feed_layout(spark, folder), candidate)


def watermark_per_row(spark: SparkSession, folder: str) -> DataFrame:
    marked = _marked(spark, folder, watermarks.bounded_candidate(1000))
    return marked.select("seq", "id", "timestamp", watermarks.WATERMARK)


def watermark_sliding_min(spark: SparkSession, folder: str) -> DataFrame:
    return watermarks.watermarked_min(_marked(spark, folder, watermarks.bounded_candidate(1000)))


def watermark_periodic_min(spark: SparkSession, folder: str) -> DataFrame:
    return watermarks.watermarked_min(_marked(spark, folder, watermarks.bounded_candidate(3000)))


def watermark_punctuated_min(spark: SparkSession, folder: str, marker: str = "sensor_1") -> DataFrame:
    return watermarks.watermarked_min(
        _marked(spark, folder, watermarks.punctuated_candidate(marker)))


def watermark_ascending_min(spark: SparkSession, folder: str) -> DataFrame:
    return watermarks.watermarked_min(_marked(spark, folder, watermarks.ascending_candidate()))


def late_row_windows(spark: SparkSession, folder: str) -> DataFrame:
    return watermarks.late_row_windows(_marked(spark, folder, watermarks.bounded_candidate(1000)))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    return watermarks.late_readings(_marked(spark, folder, watermarks.bounded_candidate(1000)))


def late_window_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose published minimum lacks a late reading, with the right minimum."""
    return watermarks.window_corrections(_marked(spark, folder, watermarks.bounded_candidate(1000)))


def watermark_delays(spark: SparkSession, folder: str, delays_ms: tuple[int, ...] = (
        1, 1000, 3000, 10_000, 30_000, 60_000, 300_000, 600_000)) -> DataFrame:
    """What each watermark delay would cost the live sliding minimum."""
    return watermarks.delay_losses(parsed_readings(spark, folder), feed_layout(spark, folder), list(delays_ms))


def gateway_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each gateway delivered, repeated and garbled, and how far it lags behind."""
    return reports.gateway_report(ingest.parsed_feed(feed_lines(spark, folder), "feed"))


def fleet_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fleet's temperatures every 15 seconds."""
    return reports.fleet_timeline(readings(spark, folder))


def window_summary(spark: SparkSession, folder: str) -> DataFrame:
    return windows.arrival_summary(parsed_readings(spark, folder))


def sensor_outages(spark: SparkSession, folder: str, silence_ms: int = 15_000) -> DataFrame:
    """Silences of each sensor; the feed ends with its latest line, rejected or not."""
    end = feed_lines(spark, folder).agg(F.unix_millis(F.max("arrived_at"))).scalar()
    return reports.outages(parsed_readings(spark, folder), end, silence_ms)


def sensor_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sensor_report(_marked(spark, folder, watermarks.bounded_candidate(1000)),
                                 rising_alerts(spark, folder))


def store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, whether each store holds its last temperature."""
    latest = exports.latest_per_key(parsed_readings(spark, folder))
    return reports.store_states(latest, read_table(spark, folder, "temperatures"),
                                read_table(spark, folder, "hash_entries"))


def rising_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.rising_alerts(parsed_readings(spark, folder), keyed_layout(spark, folder))


def alert_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_deadlines(parsed_readings(spark, folder), keyed_layout(spark, folder))


def sensor_monitoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main readings, freezing warnings and rising alerts as labelled channels of one result."""
    rows = parsed_readings(spark, folder)
    monitor = routing.freezing_monitor(readings(spark, folder))
    monitor = monitor.select("channel", "seq", "id", "temperature",
                             F.lit(None).cast("bigint").alias("alert_ms"), "message")
    monitor = monitor.withColumn("id", F.when(F.col("channel") == routing.SIDE, F.lit(None))
                                 .otherwise(F.col("id")))
    found = alerts.rising_alerts(rows, keyed_layout(spark, folder))
    alert_rows = found.select(F.lit("alert").alias("channel"), F.lit(None).cast("bigint").alias("seq"),
                              "id", F.lit(None).cast("double").alias("temperature"),
                              "alert_ms", "message")
    return monitor.unionByName(alert_rows)
