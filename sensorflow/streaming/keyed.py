"""Per-key streaming state with ``applyInPandasWithState``.

Streams reject ``OVER`` windows and an update-mode aggregate yields one row
per key and batch, so operators that emit a row per reading keep their own
small per-key state: counts, sums, the first timestamp, the last few values,
the previous temperature and a pending deadline.  Each call receives one
key's rows of one micro-batch; they are sorted by ``seq``, and rows whose
``seq`` is not above the last one seen (redelivered copies) are skipped.
State per key is constant-size, and a batch's rows per key are bounded by the
source's files-per-trigger limit.

Deadline alerts use event-time timeouts on the arrival clock carried as
data: a key's deadline fires with its next reading at or after it, or when a
clock tick passes it, even if that key receives nothing more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from sensorflow.executor import ship_by_value
from sensorflow.operators.alerts import ALERT_SUFFIX, DEFAULT_DELAY_MS

ship_by_value(__name__)

READING_OUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()), T.StructField("temperature", T.DoubleType()),
])
COUNT_OUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("max_temperature", T.DoubleType()),
])
ALERT_OUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("alert_ms", T.LongType()),
    T.StructField("message", T.StringType()),
])
MONITOR_OUT = T.StructType([
    T.StructField("channel", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("alert_ms", T.LongType()), T.StructField("message", T.StringType()),
])
DEADLINE_OUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("fired_ms", T.LongType()), T.StructField("deadline_ms", T.LongType()),
])

# Pandas holds no later times, and a tick that ends a feed may lie beyond them.
LAST_PANDAS_MS = pd.Timestamp.max.value // 1_000_000

RUNNING_STATE = "n long, total double, first_ts long, last_seq long"
WINDOW_STATE = "n long, recent array<double>, last_seq long"
ALERT_STATE = "prev double, deadline long, last_seq long"


# Readings of a key that are turned into output rows at a time.
SLICE_ROWS = 10_000


def _fresh_rows(pdfs, last_seq):
    """Concatenate a key's chunks, sort by seq, drop copies and already-seen rows.

    Only numbers are kept: the key's name is known, and would be the largest column.
    """
    frames = []
    for pdf in pdfs:
        pdf = pdf.drop(columns=["id", "clock"], errors="ignore")
        if last_seq is not None:
            pdf = pdf[pdf["seq"] > last_seq]
        if len(pdf):
            frames.append(pdf)
    if not frames:
        return None
    pdf = pd.concat(frames, ignore_index=True)
    frames.clear()
    if not pdf["seq"].is_monotonic_increasing:
        pdf = pdf.sort_values("seq", kind="stable")
    return pdf if pdf["seq"].is_unique else pdf.drop_duplicates("seq")


def running_sum_state(key, pdfs, state):
    n, total, first_ts, last_seq = state.get if state.exists else (0, 0.0, None, None)
    pdf = _fresh_rows(pdfs, last_seq)
    if pdf is None:
        return
    temps = pdf["temperature"].to_numpy(dtype="float64")
    sums = np.cumsum(np.concatenate([[total], temps]))[1:]
    if first_ts is None:
        first_ts = int(pdf["timestamp"].iloc[0])
    state.update((n + len(pdf), float(sums[-1]), first_ts, int(pdf["seq"].iloc[-1])))
    yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "id": key[0],
                        "timestamp": first_ts, "temperature": sums})


def rolling_reduce_state(step: int = 10, add: float = 20.0):
    def run(key, pdfs, state):
        n, total, first_ts, last_seq = state.get if state.exists else (0, 0.0, None, None)
        pdf = _fresh_rows(pdfs, last_seq)
        if pdf is None:
            return
        if first_ts is None:
            first_ts = int(pdf["timestamp"].iloc[0])
        pos = np.arange(n + 1, n + len(pdf) + 1)
        first = pos == 1
        ts = pd.array(np.where(first, pdf["timestamp"].to_numpy(), first_ts + step * (pos - 1)), dtype="Int64")
        # Sums beyond 64 bits have wrapped around.
        ts[~first & (first_ts > np.iinfo(np.int64).max - step * (pos - 1))] = pd.NA
        temp = np.where(first, pdf["temperature"].to_numpy(), pdf["temperature"].to_numpy() + add)
        state.update((n + len(pdf), total, first_ts, int(pdf["seq"].iloc[-1])))
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "id": key[0],
                            "timestamp": ts, "temperature": temp})
    return run


def count_window_state(size: int, slide: int, full_only: bool):
    """Count windows of ``size`` every ``slide`` readings; ``full_only`` skips short ones."""

    def run(key, pdfs, state):
        n, recent, last_seq = state.get if state.exists else (0, [], None)
        pdf = _fresh_rows(pdfs, last_seq)
        if pdf is None:
            return
        values = list(recent) + pdf["temperature"].tolist()
        base = n - len(recent)
        ns, maxes = [], []
        for i in range(len(recent), len(values)):
            pos = base + i + 1
            if pos % slide == 0 and (not full_only or pos >= size):
                ns.append(pos)
                maxes.append(max(values[max(0, i - size + 1):i + 1]))
        n += len(pdf)
        state.update((n, values[-(size - 1):] if size > 1 else [], int(pdf["seq"].iloc[-1])))
        if ns:
            yield pd.DataFrame({"id": key[0], "n": ns, "max_temperature": maxes})

    return run


def _alert_rows(pdf, state_tuple, delay, watermark):
    prev, d, last_seq = state_tuple
    alerts = []
    for seq, a, t in zip(pdf["seq"].tolist(), pdf["arrival_ms"].tolist(), pdf["temperature"].tolist()):
        if d is not None and d <= a:
            alerts.append(d)
            d = None
        if t > prev:
            if d is None:
                d = a + delay
        elif t < prev:
            d = None
        prev = t
        last_seq = seq
    if d is not None and watermark is not None and d < watermark:
        alerts.append(d)
        d = None
    return (prev, d, last_seq), alerts


def _emit(key, alerts, pdf, monitor, freezing_below):
    name = key[0]
    if alerts:
        alert_rows = pd.DataFrame({"id": name, "alert_ms": pd.array(alerts, dtype="Int64"),
                                   "message": name + ALERT_SUFFIX})
    if not monitor:
        if alerts:
            yield alert_rows
        return
    # Main and side rows are plain projections of the batch's fresh readings;
    # typed columns keep 64-bit ids out of floating point.
    parts = []
    if pdf is not None:
        seq = pd.array(pdf["seq"].to_numpy(dtype="int64"), dtype="Int64")
        temp = pd.array(pdf["temperature"].to_numpy(dtype="float64"), dtype="Float64")
        parts.append(pd.DataFrame({"channel": "main", "seq": seq, "id": name, "temperature": temp}))
        cold = (pdf["temperature"] < freezing_below).to_numpy()
        if cold.any():
            parts.append(pd.DataFrame({"channel": "side", "seq": seq[cold],
                                       "message": "Freezing warning"}))
    if alerts:
        parts.append(alert_rows.assign(channel="alert"))
    if parts:
        out = pd.concat(parts, ignore_index=True).reindex(columns=MONITOR_OUT.fieldNames())
        yield pd.DataFrame({
            "channel": out["channel"], "seq": out["seq"].astype("Int64"),
            "id": out["id"].astype(object).where(out["id"].notna(), None),
            "temperature": out["temperature"].astype("Float64"),
            "alert_ms": out["alert_ms"].astype("Int64"),
            "message": out["message"].astype(object).where(out["message"].notna(), None),
        })


def alert_state(delay: int = DEFAULT_DELAY_MS, initial: float = 0.0, monitor: bool = False,
                freezing_below: float = 32.0):
    """Deadline alerts per sensor (optionally with the monitor's main and side rows)."""

    def run(key, pdfs, state):
        if key[0] is None:
            return
        current = state.get if state.exists else (initial, None, None)
        if state.hasTimedOut:
            prev, d, last_seq = current
            state.update((prev, None, last_seq))
            yield from _emit(key, [d] if d is not None else [], None, monitor, freezing_below)
            return
        pdf = _fresh_rows(pdfs, current[2])
        if pdf is None:
            return
        for at in range(0, len(pdf), SLICE_ROWS):
            part = pdf.iloc[at:at + SLICE_ROWS]
            # Silence can only follow the last reading.
            watermark = state.getCurrentWatermarkMs() if at + SLICE_ROWS >= len(pdf) else None
            current, alerts = _alert_rows(part, current, delay, watermark)
            yield from _emit(key, alerts, part, monitor, freezing_below)
        state.update(current)
        if current[1] is not None:
            state.setTimeoutTimestamp(current[1])

    return run


def deadline_state(delay: int = DEFAULT_DELAY_MS, initial: float = 0.0):
    """Per reading, the deadline that fired since the one before and the deadline pending after it."""

    def run(key, pdfs, state):
        prev, pending, last_seq = state.get if state.exists else (initial, None, None)
        pdf = _fresh_rows(pdfs, last_seq)
        if pdf is None:
            return
        fired, after = [], []
        for at, temperature in zip(pdf["arrival_ms"].tolist(), pdf["temperature"].tolist()):
            due = pending is not None and pending <= at
            fired.append(pending if due else None)
            if due or temperature < prev:
                pending = None
            if temperature > prev and pending is None:
                pending = at + delay
            prev = temperature
            after.append(pending)
        state.update((prev, pending, int(pdf["seq"].iloc[-1])))
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "id": key[0],
                            "fired_ms": pd.array(fired, dtype="Int64"),
                            "deadline_ms": pd.array(after, dtype="Int64")})

    return run


def _readings_only(readings: DataFrame) -> DataFrame:
    return readings.filter(~F.col("tick")).drop("tick")


def running_sums(readings: DataFrame) -> DataFrame:
    """Per-reading cumulative sum per sensor (``seq, id, timestamp, temperature``)."""
    return (_readings_only(readings).groupBy("id")
            .applyInPandasWithState(running_sum_state, READING_OUT, RUNNING_STATE,
                                    "append", GroupStateTimeout.NoTimeout))


def rolling_reduces(readings: DataFrame, step: int = 10, add: float = 20.0) -> DataFrame:
    """Per-reading rolling reduce per sensor."""
    return (_readings_only(readings).groupBy("id")
            .applyInPandasWithState(rolling_reduce_state(step, add), READING_OUT, RUNNING_STATE,
                                    "append", GroupStateTimeout.NoTimeout))


def count_windows(readings: DataFrame, size: int, slide: int, full_only: bool) -> DataFrame:
    """Count-window maxima per sensor (``id, n, max_temperature``)."""
    return (_readings_only(readings).groupBy("id")
            .applyInPandasWithState(count_window_state(size, slide, full_only), COUNT_OUT,
                                    WINDOW_STATE, "append", GroupStateTimeout.NoTimeout))


def clocked(readings: DataFrame) -> DataFrame:
    """Add ``clock``, by which clock ticks alone decide which timers of silent sensors are due.

    Arrival times may step back from one batch to the next, so a late reading can still cancel a timer that
    another sensor's reading has passed.  A tick says that all earlier arrivals have landed.  A null time is
    never late, so the engine keeps every reading.  Ticks stay in the result, with a null ``id``.
    """
    clock = F.timestamp_millis(F.when(F.col("tick"), F.least("arrival_ms", F.lit(LAST_PANDAS_MS))))
    return readings.withColumn("clock", clock).withWatermark("clock", "0 seconds").drop("tick")


def deadline_alerts(readings: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Rising-temperature alerts per sensor with event-time timers (``id, alert_ms, message``)."""
    return (clocked(readings).groupBy("id")
            .applyInPandasWithState(alert_state(delay_ms), ALERT_OUT, ALERT_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def deadline_traces(readings: DataFrame, delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Every reading with its sensor's alert deadline (``seq, id, fired_ms, deadline_ms``).

    A deadline shows on the reading that follows it, so no timer is needed.
    """
    return (_readings_only(readings).groupBy("id")
            .applyInPandasWithState(deadline_state(delay_ms), DEADLINE_OUT, ALERT_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


def monitoring(readings: DataFrame, delay_ms: int = DEFAULT_DELAY_MS,
               freezing_below: float = 32.0) -> DataFrame:
    """Main readings, freezing warnings and alerts as channels of one stateful pass."""
    return (clocked(readings).groupBy("id")
            .applyInPandasWithState(alert_state(delay_ms, monitor=True, freezing_below=freezing_below),
                                    MONITOR_OUT, ALERT_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))
