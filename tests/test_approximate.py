"""Approximate jobs stay within their stated error of the exact results."""

from __future__ import annotations

from pyspark.sql import functions as F

from sightline.jobs import accounts, desktop, mobile, reports


def within(estimate: int, exact: int, rel: float, small: int, floor: int = 100) -> bool:
    return abs(estimate - exact) <= (small if exact < floor else rel * exact)


def _compare(approx, exact, keys, cols, rel, small):
    joined = exact.join(approx, keys, "full").collect()
    assert joined
    for row in joined:
        for c in cols:
            e, a = row[f"e_{c}"], row[f"a_{c}"]
            assert e is not None and a is not None, row
            assert within(a, e, rel, small), (row, c)


def test_desktop_mau_approx(spark, small):
    cols = ["mau", "wau", "dau", "visited_5_uri_mau", "visited_5_uri_wau", "visited_5_uri_dau"]
    exact = desktop.desktop_mau_total(spark, small).select("submission_date", *[F.col(c).alias(f"e_{c}") for c in cols])
    approx = reports.desktop_mau_approx(spark, small).select("submission_date", *[F.col(c).alias(f"a_{c}") for c in cols])
    _compare(approx, exact, ["submission_date"], cols, 0.05, 5)


def test_mobile_mau_approx(spark, small):
    cols = ["mau", "wau", "dau"]
    keys = ["submission_date", "product"]
    exact = mobile.mobile_mau_by_product(spark, small).select(*keys, *[F.col(c).alias(f"e_{c}") for c in cols])
    approx = reports.mobile_mau_approx(spark, small).select(*keys, *[F.col(c).alias(f"a_{c}") for c in cols])
    _compare(approx, exact, keys, cols, 0.05, 5)


def test_account_mau_approx_by_country(spark, small):
    keys = ["submission_date", "country"]
    exact = (
        accounts.account_mau_raw(spark, small)
        .where(F.col("submission_date") >= "2019-03-28")
        .groupBy(*keys)
        .agg(F.sum("mau").alias("e_mau"), F.sum("dau").alias("e_dau"))
        .where(F.col("e_mau") > 0)
    )
    approx = reports.account_mau_approx_by_country(spark, small).select(*keys, F.col("mau").alias("a_mau"), F.col("dau").alias("a_dau"))
    joined = exact.join(approx, [F.col(k).eqNullSafe(approx[k]) for k in keys] and keys, "full")
    rows = exact.alias("e").join(
        approx.alias("a"),
        (F.col("e.submission_date") == F.col("a.submission_date")) & F.col("e.country").eqNullSafe(F.col("a.country")),
        "full",
    ).collect()
    assert rows and joined is not None
    for r in rows:
        assert r["e_mau"] is not None and r["a_mau"] is not None, r
        assert within(r["a_mau"], r["e_mau"], 0.05, 5) and within(r["a_dau"], r["e_dau"], 0.05, 5), r


def test_client_days_approx(spark, small):
    daily = mobile.mobile_clients_daily(spark, small)
    exact = daily.groupBy("country").agg(F.count_distinct("client_id").alias("e"), F.count(F.lit(1)).alias("days"))
    approx = reports.mobile_client_days_approx(spark, small)
    rows = exact.alias("x").join(approx.alias("y"), F.col("x.country").eqNullSafe(F.col("y.country")), "full").collect()
    for r in rows:
        assert within(r["clients"], r["e"], 0.03, 3) and r["client_days"] == r["days"], r


def test_duration_quantiles_rank_error(spark, small):
    daily = mobile.mobile_clients_daily(spark, small)
    values = {}
    for r in daily.select("submission_date", "durations").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in reports.mobile_duration_quantiles(spark, small).collect():
        pop = sorted(values[r.submission_date])
        assert r.clients == len(pop) and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            frac = sum(1 for x in pop if x <= v) / len(pop)
            assert v in pop and (abs(frac - q) <= 0.01 or sum(1 for x in pop if x < v) / len(pop) <= q <= frac), (r, q)
