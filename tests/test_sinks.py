import json
import os

import pytest

from sensorflow.operators import ingest, words
from sensorflow.plans import text
from sensorflow.sinks import labelled, search
from tests.helpers import SAMPLE_LINES, feed_rows


class FileHashClient:
    """A stand-in key-value client that appends HSET commands to a file (made up for the test)."""

    def __init__(self, path):
        self.path = path
        self.ops = []

    def pipeline(self):
        return self

    def hset(self, name, key, value):
        self.ops.append([name, key, value])

    def execute(self):
        with open(self.path, "a", encoding="utf-8") as fh:
            for op in self.ops:
                fh.write(json.dumps(op) + "\n")
        self.ops = []


def test_labelled_output_folders(spark, scratch):
    from sensorflow.operators import routing
    out = routing.freezing_monitor(ingest.readings(feed_rows(spark, SAMPLE_LINES)))
    labelled.write_labelled(out, os.path.join(scratch, "monitor"))
    folders = sorted(n for n in os.listdir(os.path.join(scratch, "monitor")) if n.startswith("channel="))
    assert folders == ["channel=main", "channel=side"]
    assert spark.read.parquet(os.path.join(scratch, "monitor", "channel=side")).count() == 2


def test_folder_of_text_files_to_counts(spark, scratch):
    source, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.mkdir(source)
    for name, body in (("a.txt", "one two  two\n"), ("b.txt", "two\n\none")):
        with open(os.path.join(source, name), "w", encoding="utf-8") as file:
            file.write(body)
    text.count_folder(spark, source, target)
    found = {r.word: r["count"] for r in spark.read.parquet(target).collect()}
    assert found == {r.word: r["count"] for r in words.word_count(
        spark.createDataFrame([("one two  two",), ("two",), ("",), ("one",)], "line string")).collect()}
    assert found["two"] == 3 and found["one"] == 2
