"""Activity jobs equal their reference SQL, and hand-made cases of the counts behind them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sightline.operators.spans import counts_by_day
from sightline.plans import presence
from tests.conftest import assert_matches_sql


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_counts_by_day_clip_spans_and_fill_days(spark):
    rows = [("a", day(-5), day(1)), ("a", day(1), day(1)), ("b", day(3), day(99)), ("b", day(2), day(1)), ("b", None, day(4))]
    spans = spark.createDataFrame(rows, "g string, first date, last date")
    named = {"n": (F.col("first"), F.col("last")), "none": (F.lit(None).cast("date"), F.col("last"))}
    assert sorted(map(tuple, counts_by_day(spans, named, day(0), day(4)).collect())) == [
        (day(0), 1, 0), (day(1), 2, 0), (day(2), 0, 0), (day(3), 1, 0), (day(4), 1, 0)
    ]
    grouped = counts_by_day(spans, {"n": named["n"]}, day(0), day(4), ["g"])
    assert sorted(map(tuple, grouped.collect())) == [(day(0), "a", 1), (day(1), "a", 2), (day(3), "b", 1), (day(4), "b", 1)]
    assert [r["n"] for r in counts_by_day(spans.limit(0), named, day(0), day(4)).collect()] == [0] * 5


def test_flows_tell_returns_from_new_ids(spark):
    """One id leaves on day 3 and is back on day 5; another is active again on the day it would leave."""
    id_days = spark.createDataFrame([("x", day(0)), ("x", day(5)), ("y", day(1)), ("y", day(4))], "id string, day date")
    flows = presence.daily_flows("f", presence.presence(id_days, day(0), day(7), window=3), day(0), day(7))
    got = [tuple(r)[2:] for r in flows.orderBy("submission_date").collect()]
    assert got == [(1, 1, 0, 0), (2, 1, 0, 0), (2, 0, 0, 0), (1, 0, 0, 1), (1, 0, 0, 0), (2, 0, 1, 0), (2, 0, 0, 0), (1, 0, 0, 1)]


def test_late_entries_raise_counts_as_they_arrive(spark):
    """An entry for day 1 arrives on day 3; an older active day keeps the id in longer windows."""
    known = spark.createDataFrame([("x", day(0), day(0)), ("x", day(1), day(3))], "id string, day date, known date")
    counts = presence.revised_counts(known, day(1), day(2), waits=3, windows={"two": 2, "one": 1}).collect()
    assert {tuple(r) for r in counts} == {
        (day(1), 0, 1, 0), (day(1), 1, 1, 0), (day(1), 2, 1, 1), (day(2), 0, 0, 0), (day(2), 1, 1, 0), (day(2), 2, 1, 0)
    }
