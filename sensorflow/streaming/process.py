"""A caller's own function per sensor, with named state and any number of timers.

A ``SensorFunction`` sees one sensor's readings in order and the timers that it has set.  Its state and
timers survive restarts.  A timer that is due at or before a reading's arrival fires before the reading is
handled.  Timers of a silent sensor fire when a clock tick passes them (``sources.close_feed`` lands the last
ones; a live feed lands one every few seconds).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sensorflow.executor import ship_by_value
from sensorflow.operators.alerts import DEFAULT_DELAY_MS
from sensorflow.streaming.keyed import clocked

ship_by_value(__name__)

STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SensorFunction:
    """What to do with a sensor's readings and timers.

    ``state`` names the values to remember and their types, ``output`` the columns of the rows that both
    methods may yield.  ``state`` is passed to them as a dictionary whose values start as None, and ``timers``
    as one from each pending timer's name to its time in milliseconds.  Both may be changed freely.  A timer is
    no longer pending when it fires.
    """

    state = ""
    output = ""

    def on_reading(self, reading: Any, state: dict, timers: dict[str, int]) -> Iterable[tuple]:
        """``reading`` has the fields ``seq``, ``id``, ``timestamp``, ``temperature`` and ``arrival_ms``."""
        return ()

    def on_timer(self, sensor: str, name: str, at_ms: int, state: dict, timers: dict[str, int]) -> Iterable[tuple]:
        return ()


class RiseAndSilence(SensorFunction):
    """Alarms ``rising``, if a temperature rose and didn't fall again in time, and ``silent``."""

    state = "previous double"
    output = "id string, alarm string, alarm_ms long"

    def __init__(self, rise_ms: int = DEFAULT_DELAY_MS, silence_ms: int = 15_000):
        self.rise_ms, self.silence_ms = rise_ms, silence_ms

    def on_reading(self, reading, state, timers):
        before, now = state["previous"] or 0.0, reading.temperature
        if now > before:
            timers.setdefault("rising", reading.arrival_ms + self.rise_ms)
        elif now < before:
            timers.pop("rising", None)
        state["previous"] = now
        timers["silent"] = reading.arrival_ms + self.silence_ms
        return ()

    def on_timer(self, sensor, name, at_ms, state, timers):
        yield sensor, name, at_ms


class _Processor(StatefulProcessor):
    """Runs a function on one sensor's rows; keeps one engine timer, for the earliest pending one."""

    def __init__(self, function: SensorFunction, fields: list[str], stored: T.StructType, columns: list[str]):
        self.function, self.fields, self.stored, self.columns = function, fields, stored, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.saved = handle.getValueState("sensor", self.stored)

    def _load(self) -> tuple[dict, dict[str, int], int | None]:
        if not self.saved.exists():
            return dict.fromkeys(self.fields), {}, None
        *values, names, times, last_seq = self.saved.get()
        return dict(zip(self.fields, values)), dict(zip(names, times)), last_seq

    def _save(self, state: dict, timers: dict[str, int], last_seq: int | None, before: int | None) -> None:
        self.saved.update((*(state[f] for f in self.fields), list(timers), list(timers.values()), last_seq))
        earliest = min(timers.values(), default=None)
        if earliest != before:
            if before is not None:
                self.handle.deleteTimer(before)
            if earliest is not None:
                self.handle.registerTimer(earliest)

    def _fired(self, sensor: str, until: int, state: dict, timers: dict[str, int]) -> Iterator[tuple]:
        while due := sorted((at, name) for name, at in timers.items() if at <= until):
            at, name = due[0]
            del timers[name]
            yield from self.function.on_timer(sensor, name, at, state, timers)

    def _rows(self, rows: list[tuple]) -> Iterator[pd.DataFrame]:
        if rows:
            yield pd.DataFrame(rows, columns=self.columns)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:  # clock ticks
            return
        state, timers, last_seq = self._load()
        before, out = min(timers.values(), default=None), []
        batch = pd.concat(list(rows)).sort_values("seq", kind="stable")
        for reading in batch[["seq", "id", "timestamp", "temperature", "arrival_ms"]].itertuples(index=False):
            if last_seq is not None and reading.seq <= last_seq:  # a copy
                continue
            out += self._fired(key[0], reading.arrival_ms, state, timers)
            out += self.function.on_reading(reading, state, timers)
            last_seq = int(reading.seq)
        self._save(state, timers, last_seq, before)
        yield from self._rows(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        state, timers, last_seq = self._load()
        # The engine calls once for a timer set earlier, which it has removed, but the clock may have passed more.
        out = list(self._fired(key[0], timerValues.getCurrentWatermarkInMs(), state, timers))
        self._save(state, timers, last_seq, None)
        yield from self._rows(out)

    def close(self) -> None:
        pass


def process_by_sensor(readings: DataFrame, function: SensorFunction) -> DataFrame:
    """The rows that ``function`` yields over a stream of readings and clock ticks.

    Copies are skipped.  Timers need a state store that can look keys up by time, so the session's streams
    use RocksDB from here on.
    """
    readings.sparkSession.conf.set(STORE_CONF, STORE)
    own = T.StructType.fromDDL(function.state) if function.state else T.StructType()
    stored = T.StructType([*own, T.StructField("timer_names", T.ArrayType(T.StringType())),
                           T.StructField("timer_times", T.ArrayType(T.LongType())), T.StructField("last_seq", T.LongType())])
    output = T.StructType.fromDDL(function.output)
    processor = _Processor(function, own.fieldNames(), stored, output.fieldNames())
    return clocked(readings).groupBy("id").transformWithStateInPandas(processor, output, "Append", "EventTime")
