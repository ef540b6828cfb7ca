"""Generic operators on small hand-built tables, edge cases included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sightline.operators.dedup import dedup_latest
from sightline.operators.last_seen import advance_days_since, advance_last_seen_dates, backfill_last_seen, seed_from_window
from sightline.operators.mode import modal_values, rollup_with_modes
from sightline.operators.rollup import guarded_sum, safe_unix_date

D = dt.date(2019, 1, 30)


def day(offset: int) -> dt.date:
    return D + dt.timedelta(days=offset)


def test_dedup_latest_keeps_newest_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [("a", None, 1, "old"), ("a", None, 3, "new"), ("a", "d1", 2, "x"), ("b", "d1", 5, "y"), ("b", "d1", 5, "z")],
        "id string, doc string, ts long, v string",
    )
    out = dedup_latest(df, ["id", "doc"], ["ts"], ["v"]).orderBy("id", "doc").collect()
    assert [(r.id, r.doc, r.v) for r in out] == [("a", None, "new"), ("a", "d1", "x"), ("b", "d1", "y")]


def test_mode_ties_go_to_earliest_first_occurrence(spark):
    # values in time order b, a, b, a: equally frequent, b seen first
    df = spark.createDataFrame([("k", 1, "b"), ("k", 2, "a"), ("k", 3, "b"), ("k", 4, "a")], "k string, t long, v string")
    assert modal_values(df, ["k"], ["v"], "t", tie="earliest").first()["v"] == "b"
    assert modal_values(df, ["k"], ["v"], "t", tie="latest").first()["v"] == "a"


def test_mode_ignores_nulls_and_keeps_types(spark):
    df = spark.createDataFrame(
        [("k", 1, None, True), ("k", 2, None, False), ("k", 3, "x", False), ("j", 1, None, None)],
        "k string, t long, v string, flag boolean",
    )
    out = {r.k: r for r in modal_values(df, ["k"], ["v", "flag"], "t").collect()}
    assert out["k"]["v"] == "x" and out["k"]["flag"] is False
    # a group whose values are all NULL is absent; callers join the modes to their groups
    assert "j" not in out


def test_guarded_sum_and_profile_date(spark):
    df = spark.createDataFrame([("k", -1), ("k", 100000), ("k", 100001), ("k", None)], "k string, c long")
    assert df.groupBy("k").agg(guarded_sum("c").alias("s")).first()["s"] == 100000
    dates = spark.createDataFrame([(0,), (-719162,), (2932896,), (-719163,), (2932897,), (None,)], "d long")
    got = [r[0] for r in dates.select(safe_unix_date(F.col("d"))).collect()]
    assert got == [dt.date(1970, 1, 1), dt.date(1, 1, 1), dt.date(9999, 12, 31), None, None, None]


def test_seed_window_edges(spark):
    daily = spark.createDataFrame([("x", day(-28)), ("y", day(-27))], "id string, day date")
    assert [r.id for r in seed_from_window(daily, "id", "day", D).collect()] == ["y"]


def _state_schema():
    return "submission_date date, id string, country string, days_since_seen bigint, crit bigint"


def test_step_replaces_whole_row_and_expires(spark):
    prev = spark.createDataFrame(
        [
            (day(-1), "known", "DE", 3, 3),
            (day(-1), "age26", "FR", 26, None),
            (day(-1), "age27", "FR", 27, None),
            (day(-1), "critold", "US", 5, 27),
        ],
        _state_schema(),
    )
    today = spark.createDataFrame([("known", None, 1), ("critold", "US", 1)], "id string, country string, n long")
    out = advance_days_since(today, prev, "id", D, criteria={"crit": F.col("n") >= 5}).drop("n")
    rows = {r.id: r for r in out.collect()}
    assert rows["known"]["country"] is None and rows["known"]["days_since_seen"] == 0
    assert rows["known"]["crit"] == 4
    assert rows["age26"]["days_since_seen"] == 27
    assert "age27" not in rows
    assert rows["critold"]["crit"] is None and rows["critold"]["days_since_seen"] == 0


def test_step_aligns_new_columns_by_name(spark):
    prev = spark.createDataFrame([(day(-1), "a", "DE", 0, None)], _state_schema())
    today = spark.createDataFrame([("b", "FR", True)], "id string, country string, engaged boolean")
    out = advance_days_since(today, prev, "id", D, criteria={"crit": F.lit(False)})
    assert out.columns == ["submission_date", "id", "country", "engaged", "days_since_seen", "crit"]
    rows = {r.id: r for r in out.collect()}
    assert rows["a"]["engaged"] is None and rows["b"]["engaged"] is True


def test_date_step_tier1_rules(spark):
    prev = spark.createDataFrame(
        [(day(-1), day(-3), day(-27), "a", "US"), (day(-1), day(-27), day(-28), "b", "FR"), (day(-1), day(-28), None, "c", "DE")],
        "submission_date date, date_last_seen date, tier1 date, id string, country string",
    )
    today = spark.createDataFrame([("a", "XX", False)], "id string, country string, flag boolean")
    out = advance_last_seen_dates(today, prev, "id", D, criteria={"tier1": F.col("flag")}, drop=["flag"])
    rows = {r.id: r for r in out.collect()}
    assert rows["a"]["date_last_seen"] == D and rows["a"]["tier1"] == day(-27) and rows["a"]["country"] == "XX"
    assert rows["b"]["date_last_seen"] == day(-27) and rows["b"]["tier1"] is None
    assert "c" not in rows


def _random_daily(seed: int, ids: int, days: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(ids):
        for d in range(days):
            if rnd.random() < 0.25:
                rows.append((f"id{i}", day(d - days), rnd.choice(["US", "GB", None]), rnd.choice([None, 1, 7])))
    return rows


def test_backfill_equals_repeated_steps(spark):
    rows = _random_daily(7, 25, 70)
    daily = spark.createDataFrame(rows, "id string, day date, country string, n long")
    start, end = day(-70), day(-1)
    crit = {"crit_day": F.col("n") >= 5}
    one_pass = backfill_last_seen(daily, "id", "day", start, end, criteria=crit)
    expected = {
        (r.submission_date, r.id): (r.day, r.country, r.crit_day) for r in one_pass.collect()
    }
    state = None
    got = {}
    current = start
    while current <= end:
        today = daily.where(F.col("day") == F.lit(current)).select(
            "id", "country", "n", F.lit(current).alias("date_last_seen")
        ).drop("date_last_seen")
        if state is None:
            state = spark.createDataFrame([], "submission_date date, date_last_seen date, crit_day date, id string, country string, n long")
        state = advance_last_seen_dates(today, state, "id", current, criteria=crit, generated_time=F.lit(None)).drop("generated_time")
        state = spark.createDataFrame(state.collect(), state.schema)
        for r in state.collect():
            got[(r.submission_date, r.id)] = (r.date_last_seen, r.country, r.crit_day)
        current += dt.timedelta(days=1)
    assert got == expected


def test_backfill_continues_from_carried_state(spark):
    rows = _random_daily(11, 20, 60)
    daily = spark.createDataFrame(rows, "id string, day date, country string, n long")
    crit = {"crit_day": F.col("n") >= 5}
    full = backfill_last_seen(daily, "id", "day", day(-60), day(-1), criteria=crit)
    mid = day(-30)
    before = full.where(F.col("submission_date") == F.lit(mid - dt.timedelta(days=1))).drop("submission_date")
    rest = backfill_last_seen(daily, "id", "day", mid, day(-1), criteria=crit, carried=before)
    key = lambda df: sorted((r.submission_date, r.id, r.day, r.country, r.crit_day) for r in df.collect())
    assert key(rest) == key(full.where(F.col("submission_date") >= F.lit(mid)))


def test_trailing_counts_equal_counts_over_the_state(spark):
    from sightline.operators.counts import active_user_counts, trailing_window_counts

    rows = _random_daily(5, 40, 50)
    daily = spark.createDataFrame(rows, "id string, day date, country string, n long")
    start, end = day(-40), day(-1)
    crit = {"c_": F.col("n") >= 5}
    state = backfill_last_seen(daily, "id", "day", start, end, criteria={"c_day": F.col("n") >= 5})
    age = F.datediff("submission_date", "day")
    c_age = F.datediff("submission_date", "c_day")
    keep = F.col("country").isNotNull()
    exact = active_user_counts(
        state.where(keep),
        ["submission_date", "country"],
        {"mau": age < 28, "wau": age < 7, "dau": age < 1, "c_mau": c_age < 28, "c_wau": c_age < 7, "c_dau": c_age < 1},
    )
    fast = trailing_window_counts(daily, "id", "day", start, end, {"country": F.col("country")}, criteria=crit, keep=keep)
    key = lambda df: sorted(tuple(r[c] for c in ("submission_date", "country", "mau", "wau", "dau", "c_mau", "c_wau", "c_dau")) for r in df.collect())
    assert key(fast) == key(exact)


def test_rollup_counts_only_values_that_differ(spark):
    rows = [("a", 1, "x", "p", 2), ("a", 2, "x", "q", 3), ("a", 3, None, "q", None), ("b", 1, None, "r", 1), ("b", 2, None, "s", 1)]
    df = spark.createDataFrame(rows, "k string, t long, same string, other string, n long").repartition("k")
    out = rollup_with_modes(df, ["k"], ["same", "other"], "t", sums={"n": F.col("n")}, mins={"first": F.col("t")})
    assert sorted(map(tuple, out.collect())) == [("a", 5, 1, "x", "q"), ("b", 2, 1, None, "r")]
    tree = out._jdf.queryExecution().executedPlan().toString()
    assert tree.count("Exchange") == tree.count("Exchange hashpartitioning(k") == 2  # one shuffle, in the final and the initial plan
