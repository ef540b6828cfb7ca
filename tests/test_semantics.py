"""Hand-built cases for the rules that are easy to get wrong, plus invariance checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sightline.plans import accounts as accounts_plan
from sightline.plans import mobile as mobile_plan
from sightline.sources import schemas
from tests.conftest import rows_of

DAY = dt.date(2017, 1, 5)


def ping(client, doc, ts, sessions=1, country="US", app="Fennec", os="Android"):
    """A made-up core ping for the tests, with the fields the rollup reads."""
    return {
        "submission_date_s3": DAY,
        "client_id": client,
        "profile_date": 17000,
        "sessions": sessions,
        "durations": 10,
        "flash_usage": 0,
        "app_name": app,
        "os": os,
        "metadata": {"document_id": doc, "timestamp": ts, "geo_country": country, "geo_city": None,
                     "app_build_id": None, "normalized_channel": "release"},
        "experiments": {"key_value": []},
    }


def pings_df(spark, rows):
    cols = schemas.column_names(schemas.MOBILE_CORE_PINGS)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.MOBILE_CORE_PINGS)


def test_ids_differing_in_case_are_deduplicated_apart_then_merged(spark):
    df = pings_df(spark, [ping("ABC", "d1", 1, sessions=2), ping("abc", "d1", 2, sessions=3), ping("abc", "d1", 1, sessions=5)])
    out = mobile_plan.clients_daily(df).collect()
    assert len(out) == 1 and out[0].client_id == "abc"
    # 'ABC' keeps its only copy (2), 'abc' keeps its newest copy (3)
    assert out[0].sessions == 5


def test_canary_in_any_case_is_removed(spark):
    canary = "C0FFEEC0-FFEE-C0FF-EEC0-FFEEC0FFEEC0"
    df = pings_df(spark, [ping(canary, "d1", 1), ping("x", "d2", 1)])
    assert [r.client_id for r in mobile_plan.clients_daily(df).collect()] == ["x"]


def test_mobile_tier1_follows_the_modal_country(spark):
    # one tier-1 ping and two from another country: the day's country is not tier 1
    df = pings_df(spark, [ping("c", "d1", 1, country="US"), ping("c", "d2", 2, country="BR"), ping("c", "d3", 3, country="BR")])
    daily = mobile_plan.clients_daily(df)
    state = mobile_plan.last_seen_seed(daily, DAY).first()
    assert state.country == "BR" and state.date_last_seen_in_tier1_country is None


def events_df(spark, rows):
    """Made-up account log events for the tests."""
    return spark.createDataFrame(rows, "submission_timestamp timestamp, user_id string, country string, event_type string")


def test_account_tier1_counts_any_event(spark):
    ts = dt.datetime(2019, 3, 5, 12, tzinfo=dt.timezone.utc)
    df = events_df(
        spark,
        [
            (ts, "u", "United States", "fxa_login - complete"),
            (ts + dt.timedelta(minutes=1), "u", "Brazil", "fxa_login - complete"),
            (ts + dt.timedelta(minutes=2), "u", "Brazil", "fxa_login - complete"),
            (ts, "v", None, "fxa_login - complete"),
            (ts, "w", "Canada", "fxa_email - sent"),
            (ts, None, "Canada", "fxa_login - complete"),
        ],
    )
    rows = {r.user_id: r for r in accounts_plan.live_users_daily(df).collect()}
    assert rows["u"].country == "Brazil" and rows["u"].seen_in_tier1_country is True
    assert rows["v"].country is None and rows["v"].seen_in_tier1_country is False
    assert set(rows) == {"u", "v"}


def test_rollup_ignores_input_order_and_partitioning(spark, tiny):
    pings = spark.read.schema(schemas.MOBILE_CORE_PINGS).parquet(f"{tiny}/mobile_core_pings.parquet")
    shuffled = pings.withColumn("_r", F.rand(7)).orderBy("_r").drop("_r").repartition(13)
    assert rows_of(mobile_plan.clients_daily(shuffled)).equals(rows_of(mobile_plan.clients_daily(pings)))
