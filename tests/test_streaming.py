"""Streams over landing folders equal their batch forms, across a restart and batch cuts."""

import os

import pandas as pd
import pytest
from sensorflow.operators import ingest, rolling, windows, words
from sensorflow.operators.alerts import alert_deadlines, rising_alerts
from sensorflow.operators.sequence import plan_layout
from sensorflow.streaming import jobs
from sensorflow.streaming.keyed import alert_state
from sensorflow.sources.tables import TEXT_LINES_SCHEMA, TOPIC_SCHEMA
from sensorflow.streaming.sources import (
    close_feed, feed_stream, land, raw_line_stream, text_stream, topic_stream,
)
from tests.helpers import EPOCH, feed_rows, sorted_rows


def made_up_lines(n=240):
    # Invented readings for three sensors with a few bad lines and copies.
    out = []
    for i in range(n):
        sid = ["s1", "s2", "s10"][i % 3] if i % 5 else "s1"
        temp = (i * 7919 % 23) - 3 + (0.5 if i % 4 == 0 else 0)
        out.append(f"{sid}, {1741593600 + i // 3 - (i % 7)}, {temp}")
    out[17] = "garbage"
    out[42] = "s2,notanumber,1"
    return out


def replay(spark, scratch, lines_df, job, close=False):
    landing = os.path.join(scratch, "landing")
    ids = [r.line_id for r in lines_df.select("line_id").distinct().orderBy("line_id").collect()]
    cuts = [ids[0] - 1, ids[len(ids) // 4], ids[len(ids) // 2], ids[3 * len(ids) // 4], ids[-1]]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        land(lines_df.filter(f"line_id > {lo} AND line_id <= {hi}"), landing)
        if i % 2 == 1:
            jobs.run_until_drained(job(feed_stream(spark, landing, 1), out, ckpt))
    if close:
        close_feed(spark, landing)
        jobs.run_until_drained(job(feed_stream(spark, landing, 1), out, ckpt))
    return out


def lines_with_copies(spark):
    lines = feed_rows(spark, made_up_lines(), arrival_step_ms=700)
    return lines.unionByName(lines.filter("line_id % 29 = 0"))


def test_running_sum_stream_equals_batch(spark, scratch):
    lines = lines_with_copies(spark)
    out = replay(spark, scratch, lines, jobs.running_sum_job)
    got = sorted_rows(jobs.read_output(spark, out, jobs.keyed.READING_OUT))
    parsed = ingest.candidate_rows(lines)
    exp = sorted_rows(rolling.running_sum(parsed, plan_layout(parsed, min_buckets=2)))
    assert [g[:3] for g in got] == [e[:3] for e in exp]
    assert all(abs(g[3] - e[3]) < 1e-9 for g, e in zip(got, exp))


def test_count_window_streams_equal_batch(spark, scratch):
    lines = lines_with_copies(spark)
    parsed = ingest.candidate_rows(lines)
    layout = plan_layout(parsed, min_buckets=2)
    out = replay(spark, os.path.join(scratch, "t"), lines, jobs.count_sliding_job)
    assert sorted_rows(jobs.read_output(spark, out, jobs.keyed.COUNT_OUT)) == \
        sorted_rows(rolling.count_sliding_max(parsed, layout))


def test_alert_stream_fires_pending_deadlines_at_close(spark, scratch):
    lines = lines_with_copies(spark)
    out = replay(spark, scratch, lines, jobs.rising_alerts_job, close=True)
    parsed = ingest.candidate_rows(lines)
    exp = sorted_rows(rising_alerts(parsed, plan_layout(parsed, min_buckets=2)))
    assert sorted_rows(jobs.read_output(spark, out, jobs.keyed.ALERT_OUT)) == exp


def test_ingest_stream_drops_copies_across_batches(spark, scratch):
    lines = lines_with_copies(spark)
    out = replay(spark, scratch, lines, jobs.ingest_job)
    readings, rejects = jobs.ingest_result(spark, out)
    assert sorted_rows(readings) == sorted_rows(ingest.readings(lines))
    assert sorted_rows(rejects) == sorted_rows(ingest.rejects(lines))


def test_copies_in_later_batches_and_late_first_deliveries(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "out", "ckpt"))
    first = feed_rows(spark, ["a, 1, 1", "a, 1, 2"], start_id=10, arrivals=[7_200_000, 7_200_100])
    late = feed_rows(spark, ["b, 1, 3"], start_id=5, arrivals=[0])
    for rows in (first, first.unionByName(late), late):
        land(rows, landing)
        jobs.run_until_drained(jobs.ingest_job(feed_stream(spark, landing), out, ckpt))
    assert sorted_rows(jobs.ingest_result(spark, out)[0], ["seq", "id"]) == [(5, "b"), (10, "a"), (11, "a")]


def test_deadline_stream_equals_batch_with_equal_arrivals(spark, scratch):
    lines = feed_rows(spark, made_up_lines(), arrivals=[i // 3 * 1900 for i in range(240)])
    out = replay(spark, scratch, lines, jobs.alert_deadlines_job)
    parsed = ingest.candidate_rows(lines)
    assert sorted_rows(jobs.read_output(spark, out, jobs.keyed.DEADLINE_OUT)) == \
        sorted_rows(alert_deadlines(parsed, plan_layout(parsed, key="id")))


def test_bare_text_feed_keeps_order_across_restarts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "out", "ckpt"))
    os.mkdir(landing)
    sent = []
    for step in range(3):
        for part in range(3):
            lines = [f"s{part}, {step}, {i}" for i in range(5)] + ["", "bad\rline", "s9, 1, 1\r"]
            with open(os.path.join(landing, f"{step}-{part}.txt"), "w", newline="") as file:
                file.write("".join(line + "\n" for line in lines))
            sent += lines
        jobs.run_until_drained(jobs.text_feed_job(raw_line_stream(spark, landing), out, ckpt))
    readings, rejects = jobs.ingest_result(spark, out)
    good = [line for line in sent if line.count(",") == 2]
    found = readings.orderBy("seq").collect()
    assert [(r.id, r.timestamp, r.temperature) for r in found] == [
        (name, int(at), float(value)) for name, at, value in (line.split(", ") for line in good)]
    assert [r.arrival_ms for r in found] == sorted(r.arrival_ms for r in found)
    assert sorted(r.line for r in rejects.collect()) == sorted(line for line in sent if line not in good)
    seqs = [r.seq for r in readings.collect()] + [r.line_id for r in rejects.collect()]
    assert sorted(seqs) == list(range(1, len(sent) + 1))


def test_line_echo_stream_keeps_copies_and_skips_ticks(spark, scratch):
    lines = lines_with_copies(spark)
    out = replay(spark, scratch, lines, jobs.line_echo_job, close=True)
    got = sorted_rows(jobs.read_output(spark, out, jobs.ECHO_SCHEMA))
    exp = sorted((r.line_id, "stream1", r.line) for r in lines.collect())
    assert got == exp


class _NoState:
    """A sensor's state before its first batch."""

    exists = hasTimedOut = False

    def getCurrentWatermarkMs(self):
        return 0

    def update(self, value):
        self.value = value

    def setTimeoutTimestamp(self, at):
        self.timeout = at


def test_a_busy_sensors_readings_are_monitored_a_slice_at_a_time():
    n = 60_000
    rows = pd.DataFrame({"seq": range(n), "id": "hot", "timestamp": 1, "temperature": [30.0, 40.0] * (n // 2),
                         "arrival_ms": range(0, 6000 * n, 6000)})
    chunks = [rows[at:at + 7000] for at in range(0, n, 7000)]
    state = _NoState()
    frames = list(alert_state(monitor=True)(("hot",), [*chunks[::-1], chunks[2]], state))
    assert max(map(len, frames)) <= 30_000
    out = pd.concat(frames)
    assert out[out["channel"] == "main"]["seq"].tolist() == list(range(n))
    assert out[out["channel"] == "side"]["seq"].tolist() == list(range(0, n, 2))
    # Every rise is followed by silence for six seconds; the last one is still pending.
    rises = [6000 * i + 5000 for i in range(n)]
    assert out[out["channel"] == "alert"]["alert_ms"].tolist() == [rises[0], *rises[1:-1:2]]
    assert state.value == (40.0, rises[-1], n - 1) and state.timeout == rises[-1]


def test_alert_and_monitoring_streams_when_arrivals_step_back(spark, scratch):
    # Made-up readings: the second batch starts before the first one ended, and a fall there cancels an alert.
    landing = os.path.join(scratch, "landing")
    sent = ["a, 1, 5", "b, 1, 7", "a, 1, 3", "b, 1, 8", "c, 1, 1", "a, 1, 4", "b, 1, 2", "c, 1, 0"]
    lines = feed_rows(spark, sent, arrivals=[0, 9000, 4000, 9500, 30_000, 8000, 12_000, 36_000])
    outs = {}
    for name, job in (("alerts", jobs.rising_alerts_job), ("monitor", jobs.monitoring_job)):
        outs[name] = os.path.join(scratch, name)
    for lo in (0, 2, 5, 8):
        land(lines.filter(f"line_id > {lo} AND line_id <= {lo + 3 - (lo == 0)}"), landing) if lo < 8 else close_feed(spark, landing)
        for name, job in (("alerts", jobs.rising_alerts_job), ("monitor", jobs.monitoring_job)):
            jobs.run_until_drained(job(feed_stream(spark, landing, 1), outs[name], outs[name] + "-checkpoint"))
    parsed = ingest.candidate_rows(lines)
    expected = sorted_rows(rising_alerts(parsed, plan_layout(parsed, key="id")))
    assert sorted_rows(jobs.read_output(spark, outs["alerts"], jobs.keyed.ALERT_OUT)) == expected
    monitor = jobs.read_output(spark, outs["monitor"], jobs.keyed.MONITOR_OUT)
    assert sorted_rows(monitor.filter("channel = 'alert'"), ["id", "alert_ms", "message"]) == expected
    assert [r[0] for r in sorted_rows(monitor.filter("channel = 'main'"), ["seq"])] == list(range(1, 9))


def keyed(parsed):
    return plan_layout(parsed, key="id")


# Each job with the schema of its files and its batch form.
FILE_JOBS = {
    "rolling reduce": (jobs.rolling_reduce_job, jobs.keyed.READING_OUT, lambda p: rolling.rolling_reduce(p, keyed(p))),
    "count tumbling": (jobs.count_tumbling_job, jobs.keyed.COUNT_OUT, lambda p: rolling.count_tumbling_max(p, keyed(p))),
    "arrival windows": (lambda *a: jobs.arrival_window_job(*a, slide_ms=5000), jobs.windows.WINDOW_MS_OUT, windows.sliding_min_arrival),
}


@pytest.mark.parametrize("name", FILE_JOBS)
def test_file_jobs_equal_their_batch_forms(spark, scratch, name):
    job, schema, batch = FILE_JOBS[name]
    lines = lines_with_copies(spark)
    lines = lines.unionByName(feed_rows(spark, ["late, 9223372036854775800, 1"] * 3, start_id=900, arrivals=[170_000] * 3))
    out = replay(spark, scratch, lines, job, close=True)
    assert sorted_rows(jobs.read_output(spark, out, schema)) == sorted_rows(batch(ingest.candidate_rows(lines)))


def test_word_jobs(spark, scratch):
    # Made-up lines with repeated words, empty tokens and an empty line.
    texts = ["one two  two", "", "two Two three ", "one", "three two one"]
    lines = spark.createDataFrame([(i, "f", i, EPOCH, t) for i, t in enumerate(texts, 1)], TEXT_LINES_SCHEMA)
    for lo in (0, 3):
        land(lines.filter(f"line_id > {lo} AND line_id <= {lo + 3}"), f"{scratch}/landing")
        for name, job in (("running", jobs.running_word_count_job), ("totals", jobs.word_totals_job)):
            jobs.run_until_drained(job(text_stream(spark, f"{scratch}/landing"), f"{scratch}/{name}", f"{scratch}/{name}-checkpoint"))
    seen, running = {}, []
    for i, text in enumerate(texts, 1):
        for position, word in enumerate(text.rstrip(" ").split(" ")):
            if word:
                seen[word] = seen.get(word, 0) + 1
                running.append((i, position, word, seen[word]))
    assert sorted_rows(jobs.running_word_count_result(spark, f"{scratch}/running")) == running
    assert sorted_rows(jobs.word_totals_result(spark, f"{scratch}/totals")) == sorted(seen.items())


def test_topic_jobs(spark, scratch):
    # Made-up records: good ones, a broken one and a missing value.
    values = [b"a, 1, 2.5", None, b"junk", b"b, 2, 10000000"]
    records = spark.createDataFrame([(None, v, "sensortest", 0, i, EPOCH, 0) for i, v in enumerate(values)], TOPIC_SCHEMA)
    for lo in (0, 2):
        land(records.filter(f"offset >= {lo} AND offset < {lo + 2}"), f"{scratch}/landing")
        for name, job in (("typed", jobs.topic_ingest_job), ("texts", jobs.topic_reformat_job)):
            jobs.run_until_drained(job(topic_stream(spark, f"{scratch}/landing"), f"{scratch}/{name}", f"{scratch}/{name}-checkpoint"))
    read = lambda path, schema: sorted_rows(jobs.BatchFiles(f"{scratch}/{path}").read(spark, schema))
    assert read("typed/readings", jobs.TOPIC_READINGS_SCHEMA) == sorted_rows(ingest.topic_readings(records))
    assert read("typed/rejects", jobs.TOPIC_REJECTS_SCHEMA) == sorted_rows(ingest.topic_rejects(records))
    assert [r[2] for r in read("texts/messages", jobs.MESSAGES_SCHEMA)] == ["SensorReading(a,1,2.5)", "SensorReading(b,2,1.0E7)"]
