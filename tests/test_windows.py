"""Summaries of arrival-time windows against a plain evaluation, on readings that the test makes."""

import pytest

from sensorflow.operators import windows
from tests.helpers import readings_df
from tests.test_rolling import random_readings


def test_summary_deals_a_bounded_number_of_readings_to_a_task(spark, monkeypatch):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 50)
    rows = random_readings(3, n=600)
    found = windows.arrival_summary(readings_df(spark, rows + rows[::3]))
    expected = {}
    for seq, name, _, temperature, at in sorted(rows):
        for start in range(at // 5000 * 5000 - 10_000, at + 1, 5000):
            expected.setdefault((name, start, start + 15_000), []).append(temperature)
    assert found.rdd.getNumPartitions() == 16  # 800 rows, copies included
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == {
        key: (len(t), max(t), pytest.approx(sum(t) / len(t)), t[0], t[-1]) for key, t in expected.items()}
