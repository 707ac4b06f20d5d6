from pyspark.sql import functions as F

from sensorflow.functions.parsing import parsed_columns
from sensorflow.operators import ingest
from tests.helpers import SAMPLE_LINES, feed_rows, sorted_rows


def parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return [(r.id, r.timestamp, r.temperature, r.reason) for r in parsed_columns(df, F.col("line")).collect()]


def test_field_rules(spark):
    got = parse(spark, ["a,\t1 , 2.5", "a,1,2.5,extra", ",1,2.5", "a,1", "a,1,", "",
                        "a,1.5,2", "a,1,warm", "a,1,NaN", "a,1,Infinity", "a,1, ",
                        "a,+7,-1e2", "a,1,2.5\r", "a,99999999999999999999,1",
                        "a ,1,2", ",,,", "a,1,2,,,"])
    assert got == [
        ("a", 1, 2.5, None), ("a", 1, 2.5, None), ("", 1, 2.5, None),
        (None, None, None, "missing_field"), (None, None, None, "missing_field"),
        (None, None, None, "missing_field"), (None, None, None, "bad_timestamp"),
        (None, None, None, "bad_temperature"), (None, None, None, "bad_temperature"),
        (None, None, None, "bad_temperature"), (None, None, None, "bad_temperature"),
        ("a", 7, -100.0, None), ("a", 1, 2.5, None), (None, None, None, "bad_timestamp"),
        ("a ", 1, 2.0, None), (None, None, None, "missing_field"), ("a", 1, 2.0, None),
    ]


def test_readings_and_rejects_partition_the_feed(spark):
    # Made-up feed: two copies of line 2 and two bad lines.
    lines = feed_rows(spark, ["s1,10,1.0", "s2,11,2.0", "bad line", "s3,x,3"])
    lines = lines.unionByName(lines.filter("line_id = 2")).unionByName(lines.filter("line_id = 3"))
    good = sorted_rows(ingest.readings(lines), ["seq", "id", "timestamp", "temperature"])
    bad = sorted_rows(ingest.rejects(lines), ["line_id", "reason"])
    assert good == [(1, "s1", 10, 1.0), (2, "s2", 11, 2.0)]
    assert bad == [(3, "missing_field"), (4, "bad_timestamp")]


def test_sample_file(spark):
    rows = sorted_rows(ingest.readings(feed_rows(spark, SAMPLE_LINES)),
                       ["seq", "id", "timestamp", "temperature"])
    assert rows[4] == (5, "sensor_1", 1547718190, 35.6)
    assert len(rows) == 6


def test_fail_fast_raises(spark, scratch):
    import pytest
    lines = feed_rows(spark, ["s1,10,1.0", "s2,oops,2.0"])
    with pytest.raises(Exception, match="bad sensor line"):
        ingest.ingest_feed(lines, scratch + "/r", scratch + "/q", mode="fail_fast")


def test_quarantine_job_writes_both_tables(spark, scratch):
    lines = feed_rows(spark, ["s1,10,1.0", "s2,oops,2.0", "s3,12,3.5"])
    ingest.ingest_feed(lines, scratch + "/r", scratch + "/q")
    assert spark.read.parquet(scratch + "/r").count() == 2
    assert [r.reason for r in spark.read.parquet(scratch + "/q").collect()] == ["bad_timestamp"]


def test_topic_values(spark):
    recs = spark.createDataFrame(
        [(None, b"s1, 5, 1.5", "sensortest", 0, 100, None, 0),
         (None, None, "sensortest", 0, 101, None, 0),
         (b"s1", b"SensorReading(s1,5,1.5)", "sensortest", 1, 7, None, 0)],
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int")
    good = sorted_rows(ingest.topic_readings(recs), ["partition", "offset", "id", "timestamp"])
    bad = sorted_rows(ingest.topic_rejects(recs), ["offset", "reason"])
    assert good == [(0, 100, "s1", 5)]
    assert bad == [(7, "bad_temperature"), (101, "null_value")]


def test_malformed_bytes_in_a_topic_value_do_not_stop_the_job(spark):
    # Made-up record whose id holds a byte that UTF-8 never uses.
    value = bytearray(b"sensor_\xff, 1547718199, 35.8")
    text = spark.createDataFrame([(value,)], "value binary").select(ingest.topic_value_text(F.col("value"))).first()[0]
    assert text == "sensor_\ufffd, 1547718199, 35.8"
