"""Each batch job against its independent DuckDB formulation.

Runs on the sf0.01 tables and on the small ``odd`` copy, which carries nulls,
repeated rows and repeated keys.
"""

import os

import duckdb
import pytest

from sensorflow.plans import feed, reference_sql, text, topic, writes
from tests.helpers import _order_key

JOBS = {
    "sensor_ingest": feed.sensor_ingest, "sensor_rejects": feed.sensor_rejects,
    "topic_ingest": topic.topic_ingest, "topic_rejects": topic.topic_rejects,
    "labelled_line_echo": feed.labelled_line_echo,
    "running_temperature_sum": feed.running_temperature_sum, "rolling_reduce": feed.rolling_reduce,
    "latest_temperature": feed.latest_temperature, "temperature_direction": feed.temperature_direction,
    "prefix_filter": feed.prefix_filter, "split_by_threshold": feed.split_by_threshold,
    "select_high": feed.select_high, "select_low": feed.select_low,
    "connect_comap": feed.connect_comap, "feed_routing": feed.feed_routing, "freezing_monitor": feed.freezing_monitor,
    "freezing_warnings": feed.freezing_warnings,
    "jdbc_temperature_upsert": feed.jdbc_temperature_upsert,
    "word_count": text.word_count, "word_count_input_directory": text.word_count_input_directory,
    "tokenize_lines": text.tokenize_lines, "running_word_count": text.running_word_count,
    "word_totals": text.word_totals,
    "watermark_sliding_min": feed.watermark_sliding_min,
    "watermark_periodic_min": feed.watermark_periodic_min,
    "watermark_punctuated_min": feed.watermark_punctuated_min,
    "watermark_ascending_min": feed.watermark_ascending_min,
    "watermark_per_row": feed.watermark_per_row, "late_row_windows": feed.late_row_windows,
    "late_readings": feed.late_readings, "tumbling_min_arrival": feed.tumbling_min_arrival,
    "sliding_min_arrival": feed.sliding_min_arrival, "count_tumbling_max": feed.count_tumbling_max,
    "count_sliding_max": feed.count_sliding_max, "event_time_sliding_min": feed.event_time_sliding_min,
    "rising_alerts": feed.rising_alerts, "alert_deadlines": feed.alert_deadlines,
    "sensor_monitoring_job": feed.sensor_monitoring_job,
    "reading_messages": feed.reading_messages, "index_documents": feed.index_documents,
    "topic_reformat": topic.topic_reformat, "hash_upsert": feed.hash_upsert,
    "late_window_corrections": feed.late_window_corrections, "window_summary": feed.window_summary,
    "watermark_delays": feed.watermark_delays, "gateway_report": feed.gateway_report,
    "fleet_timeline": feed.fleet_timeline, "word_index": text.word_index,
    "sensor_outages": feed.sensor_outages, "sensor_report": feed.sensor_report,
    "store_reconciliation": feed.store_reconciliation, "readings_history": writes.readings_history,
}
TABLES = ["reading_lines", "sensor_topic", "text_lines", "temperatures", "hash_entries"]


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            path = os.path.join(data_root, folder, t + ".parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
        cons[folder] = con
    return cons


def canonical(rows):
    def norm(x):
        return round(x, 6) if isinstance(x, float) else x
    return sorted((tuple(norm(x) for x in row) for row in rows), key=_order_key)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, ducks, data_root, folder, name):
    try:
        sql = reference_sql(name)
    except FileNotFoundError:
        pytest.skip("no reference SQL")
    got = JOBS[name](spark, os.path.join(data_root, folder))
    cur = ducks[folder].execute(sql)
    exp_cols = [d[0] for d in cur.description]
    exp = cur.fetchall()
    assert got.columns == exp_cols
    assert canonical(tuple(r) for r in got.collect()) == canonical(exp)
