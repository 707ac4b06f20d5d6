"""The common history of feed and topic readings."""

import datetime as dt

import pytest

from sensorflow.operators.history import readings_history, topic_history, without_retries
from sensorflow.sources.tables import TOPIC_SCHEMA
from tests.helpers import readings_df, sorted_rows

AT = dt.datetime(2025, 3, 10, 8, 0, tzinfo=dt.timezone.utc)


def records(spark, values, key=None, partition=0):
    """Made-up topic records at consecutive offsets."""
    return spark.createDataFrame([(key, None if v is None else bytearray(v.encode()), "t", partition, offset, AT, 0)
                                  for offset, v in enumerate(values)], TOPIC_SCHEMA)


@pytest.mark.parametrize("value, reading", [
    ("s1, 10, 2.5", ("s1", 10_000, 2.5)),
    ("s1,1741593831000,2.5", ("s1", 1741593831000, 2.5)),
    ("s1,-9223372036854775808,1", ("s1", -9223372036854775808, 1.0)),
    (" SensorReading(s1,10,2.5)\r\n", ("s1", 10_000, 2.5)),
    ("SensorReading(s1,10,2.5,more)", ("SensorReading(s1", 10_000, 2.5)),
    ("SensorReading(s1,10)", "missing_field"),
    ('\t{"more": [1], "temperature": 38.988867774866414, "timestamp": 10, "id": "s,1"}', ("s,1", 10_000, 38.988867774866414)),
    ('{"id":"","timestamp":10,"temperature":-2e1}', ("", 10_000, -20.0)),
    ('{"id":7,"timestamp":10,"temperature":1}', "bad_timestamp"),
    ('{"id":"s1","timestamp":"10","temperature":1}', "bad_timestamp"),
    ('{"id":"s1","timestamp":10.5,"temperature":1}', "bad_timestamp"),
    ('{"id":"s1","timestamp":10,"temperature":"1"}', "bad_timestamp"),
    ('{"id":"s1","timestamp":10,"temperature":1e999}', "bad_timestamp"),
    ('{"id":"s1","timestamp":99999999999999999999,"temperature":1}', "bad_timestamp"),
    ('{"id":"s1","timestamp":10', "missing_field"), ("", "missing_field"), (None, "null_value"),
])
def test_forms_of_a_reading(spark, value, reading):
    [row] = topic_history(records(spark, [value])).collect()
    assert (row.reason or (row.id, row.event_ms, row.temperature)) == reading
    assert (row.source, row.position, row.value_text) == ("t-0", 0, value)


@pytest.mark.parametrize("stretch", [1, 2, 3, 100])
def test_retries_are_left_out_wherever_a_partition_is_cut(spark, stretch):
    values = ["a", "a", "a", "b", "a", None, None, "b"]
    sent = records(spark, values).union(records(spark, ["b", "b"], bytearray(b"k"), 1))
    sent = sent.union(sent.filter("offset = 4"))  # one record delivered twice
    sent = sent.union(records(spark, ["c"] * 3, partition=2).filter("offset != 1"))  # a gap in the offsets
    kept = sorted_rows(without_retries(sent, stretch), ["partition", "offset"])
    assert kept == [(0, 0), (0, 3), (0, 4), (0, 5), (0, 7), (1, 0), (2, 0), (2, 2)]


def test_unreadable_records_go_to_quarantine(spark):
    feed = readings_df(spark, [(5, "s1", 10, 1.5, 77)])
    got = readings_history(feed, records(spark, ["s2,11,2.5", "oops", "oops"]))
    assert sorted_rows(got, ["channel", "source", "position", "event_ms", "received_ms"]) == [
        ("history", "feed", 5, 10_000, 77), ("history", "t-0", 0, 11_000, 1741593600000),
        ("quarantine", "t-0", 1, None, 1741593600000)]
    empty = readings_history(feed.limit(0), records(spark, ["x"]).limit(0))
    assert empty.collect() == []
