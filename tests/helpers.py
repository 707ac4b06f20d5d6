"""Small builders shared by the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from sensorflow.sources.tables import FEED_SCHEMA

EPOCH = dt.datetime(2025, 3, 10, 8, 0, tzinfo=dt.timezone.utc)


def feed_rows(spark, lines, start_id=1, arrival_step_ms=100, arrivals=None):
    """Feed rows for raw ``lines`` with ascending ids and arrival times."""
    rows = []
    for i, line in enumerate(lines):
        ms = arrivals[i] if arrivals is not None else i * arrival_step_ms
        rows.append((start_id + i, EPOCH + dt.timedelta(milliseconds=ms), "gw-test", line))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def readings_df(spark, rows):
    """Readings from ``(seq, id, timestamp, temperature, arrival_ms)`` tuples."""
    return spark.createDataFrame(
        rows, "seq long, id string, timestamp long, temperature double, arrival_ms long")


def method_sizes(df):
    """Bytes of the largest generated method of each compiled part of the plan."""
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain("codegen")
    return [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]


def _order_key(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


def sorted_rows(df, cols=None):
    """Rows of ``df`` as tuples of ``cols``, sorted by value (nulls first)."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order_key)


# The six readings of the sample sensor file, in file order (seq = line number).
SAMPLE_LINES = [
    "sensor_1, 1547718199, 35.80018327300259",
    "sensor_6, 1547718201, 15.402984393403084",
    "sensor_7, 1547718202, 6.720945201171228",
    "sensor_10, 1547718205, 38.101067604893444",
    "sensor_1, 1547718190, 35.6",
    "sensor_1, 1547718189, 35.1",
]
