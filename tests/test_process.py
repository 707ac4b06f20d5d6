"""Callers' functions per sensor: state, timers, restarts and copies."""

import os

from pyspark.sql import types as T

from sensorflow.operators import ingest
from sensorflow.operators.alerts import rising_alerts
from sensorflow.operators.sequence import plan_layout
from sensorflow.streaming import jobs
from sensorflow.streaming.process import RiseAndSilence, SensorFunction
from tests.helpers import feed_rows, sorted_rows
from tests.test_streaming import made_up_lines, replay


class EveryThird(SensorFunction):
    """Counts readings, and reminds one and two seconds after every third."""

    state = "n long, name string"
    output = "id string, what string, at long, n long"

    def on_reading(self, reading, state, timers):
        state["n"] = (state["n"] or 0) + 1
        state["name"] = reading.id
        if state["n"] % 3 == 0:
            timers |= {"one": reading.arrival_ms + 1000, "two": reading.arrival_ms + 2000}
            yield reading.id, "third", reading.arrival_ms, state["n"]

    def on_timer(self, sensor, name, at_ms, state, timers):
        yield state["name"], name, at_ms, state["n"]


def run_plain(function, rows):
    """The function over finished rows, one sensor after the other."""
    out = []
    for sensor in sorted({r.id for r in rows}):
        state, timers = dict.fromkeys(T.StructType.fromDDL(function.state).fieldNames()), {}

        def fire(until):
            while due := sorted((at, n) for n, at in timers.items() if at <= until):
                del timers[due[0][1]]
                out.extend(function.on_timer(sensor, due[0][1], due[0][0], state, timers))

        for r in sorted((r for r in rows if r.id == sensor), key=lambda r: r.seq):
            fire(r.arrival_ms)
            out.extend(function.on_reading(r, state, timers))
        fire(float("inf"))
    return sorted(out)


def test_functions_equal_a_plain_run(spark, scratch):
    lines = feed_rows(spark, made_up_lines(), arrivals=[i * 700 + (i % 11) * 900 for i in range(240)])
    lines = lines.unionByName(lines.filter("line_id % 29 = 0"))
    rows = ingest.readings(lines).collect()
    for function in (EveryThird(), RiseAndSilence(silence_ms=3000)):
        folder = os.path.join(scratch, type(function).__name__)
        out = replay(spark, folder, lines, lambda *a: jobs.sensor_function_job(*a, function), close=True)
        found = jobs.read_output(spark, out, T.StructType.fromDDL(function.output))
        assert sorted(map(tuple, found.collect())) == run_plain(function, rows)
    # The rising alarms are those of the batch rule.
    alerts = rising_alerts(ingest.candidate_rows(lines), plan_layout(ingest.candidate_rows(lines), key="id"))
    assert sorted_rows(found.filter("alarm = 'rising'"), ["id", "alarm_ms"]) == sorted_rows(alerts, ["id", "alert_ms"])
