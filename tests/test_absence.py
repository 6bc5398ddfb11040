"""Absence alerts on lines made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import METRIC_SCHEMA
from tidewatch.streaming import absence

FIRST = dt.date(2026, 5, 1)
ROSTER = [("A", "a@example.org"), ("B", None), ("C", "c@example.org"), ("D", "d@example.org"), ("E", "e@example.org")]


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


def line(student: str | None, attended: int, loaded: int, minutes: str = "30"):
    """A line about day `attended`, loaded in the morning of day `loaded`."""
    load = dt.datetime(2026, 5, 1, 6, tzinfo=dt.timezone.utc) + dt.timedelta(days=loaded)
    return (0, "daily_metrics.csv", student, day(attended).isoformat(), minutes, "1", load)


LINES = [
    line("A", 0, 1), line("A", 0, 2), line("A", 12, 13), line("A", 13, 14, minutes="0"),  # absent from 8, back on 14, absent from 20
    line("B", 0, 1), line("B", 5, 11),  # a late line ends the absence, but the alert of day 8 stays
    line("C", 0, 12),  # first known when already absent
    line("D", 0, 1, minutes="0"), line(None, 0, 1), line("Z", 0, 1),  # never attended, no ID, not on the roster
    line("E", 0, 1), line("E", 9, 2), line("E", 16, 17),  # a day ahead of its time counts once it has passed
]
EXPECTED = {
    ("A", day(8), day(0), day(14), "a@example.org"), ("A", day(20), day(12), None, "a@example.org"),
    ("B", day(8), day(0), day(12), None), ("B", day(13), day(5), None, None),
    ("C", day(13), day(0), None, "c@example.org"),
    ("E", day(8), day(0), day(10), "e@example.org"), ("E", day(17), day(9), day(18), "e@example.org"),
}


@pytest.mark.parametrize("last_days", [(40,), (1, 2, 11, 12, 13, 40)])
def test_alerts_do_not_depend_on_the_batches(spark, tmp_path, last_days):
    table, begin = str(tmp_path / "alerts"), -1
    for batch, end in enumerate(last_days):
        part = [x for x in LINES if begin < (x[-1].date() - FIRST).days <= end]
        for _ in range(2):  # a batch that is replayed changes nothing
            absence.take_lines(spark.createDataFrame(part, METRIC_SCHEMA), table, batch)
        begin = end
    alerts = absence.read_alerts(spark, table, spark.createDataFrame(ROSTER, "student_id string, facilitator_email string"), day(22))
    rows = [tuple(r) for r in alerts.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == EXPECTED


def test_a_batch_stopped_before_it_counted_is_repeated_without_doubles(spark, tmp_path, monkeypatch):
    table, lines = str(tmp_path / "alerts"), spark.createDataFrame(LINES, METRIC_SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(absence.ChangeStore, "add", stop)
        absence.take_lines(lines, table, 0)
    absence.take_lines(lines, table, 0)
    alerts = absence.read_alerts(spark, table, spark.createDataFrame(ROSTER, "student_id string, facilitator_email string"), day(22))
    assert sorted(map(str, alerts.collect())) == sorted(map(str, set(alerts.collect()))) and alerts.count() == len(EXPECTED)


def test_no_lines_no_alerts(spark, tmp_path):
    table = str(tmp_path / "alerts")
    absence.take_lines(spark.createDataFrame([], METRIC_SCHEMA), table, 0)
    assert absence.read_alerts(spark, table, spark.createDataFrame(ROSTER, "student_id string, facilitator_email string"), day(22)).count() == 0
