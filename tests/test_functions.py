"""Column helpers: exact decimal rounding and formatting, path keys, dates."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.functions import format_fixed, path_key, round_half_even, utc_date


def test_rounding_uses_the_exact_stored_value(spark):
    vals = [0.15, 52.45, 6.25, 6.35, 2.5, 0.05, 1.015, 99.95, 0.0, -0.04, 12.349999]
    rows = spark.createDataFrame([(v,) for v in vals], "x double").select(
        "x", format_fixed("x", 1).alias("f1"), format_fixed("x", 2).alias("f2"), round_half_even("x", 1).alias("r1")
    ).collect()
    for r in rows:
        assert r.f1 == "%.1f" % r.x, r
        assert r.f2 == "%.2f" % r.x, r
        assert r.r1 == float("%.1f" % r.x), r


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_formatting_agrees_with_python(spark, xs):
    rows = spark.createDataFrame([(x,) for x in xs], "x double").select("x", format_fixed("x", 1).alias("f")).collect()
    for r in rows:
        assert r.f == "%.1f" % r.x


def test_path_key_keeps_letters_digits_underscore_hyphen(spark):
    src = ["C201 Annex/East", "C-7_(b).x", "مركز 3"]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in src], "c string").select(path_key("c")).collect()]
    assert got == ["C201_Annex_East", "C-7__b__x", "مركز_3"]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2026, 5, 3, 23, 30, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Dubai")
    try:
        got = spark.createDataFrame([(ts,)], "t timestamp").select(utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2026, 5, 3)


def test_trailing_line_breaks_and_wide_spaces(spark):
    from tidewatch.functions import is_blank_id, numeric_status, path_key

    row = spark.createDataFrame([("45\n", "\u00a0\u2003", "½٣")], "n string, i string, k string")
    assert row.select(numeric_status("n"), is_blank_id("i"), path_key("k")).first() == ("type_mismatch", True, "_٣")
