"""The single-day desktop state step with one carried, one updated and one new client."""

from __future__ import annotations

import datetime as dt

from sightline.plans import desktop as plan

DAILY = (
    "submission_date_s3 date, client_id string, active_hours_sum double, "
    "attribution struct<source:string>, scalar_parent_browser_engagement_total_uri_count_sum bigint"
)
STATE = (
    "submission_date date, client_id string, active_hours_sum double, attribution struct<source:string>, "
    "scalar_parent_browser_engagement_total_uri_count_sum bigint, days_since_seen bigint, days_since_visited_5_uri bigint"
)


def test_single_day_step(spark):
    d0, d1 = dt.date(2019, 1, 1), dt.date(2019, 1, 2)
    prev = spark.createDataFrame(
        [(d0, "a", 0.0, ("prev",), None, 0, None), (d0, "b", 0.0, ("prev",), None, 0, None)], STATE
    )
    daily = spark.createDataFrame([(d1, "b", 1.0, ("test",), None), (d1, "c", 1.0, ("test",), None)], DAILY)
    out = plan.last_seen_step(daily, prev, d1).orderBy("client_id").collect()
    got = [(r.client_id, r.active_hours_sum, r.attribution.source, r.days_since_seen, r.days_since_visited_5_uri) for r in out]
    assert got == [("a", 0.0, "prev", 1, None), ("b", 1.0, "test", 0, None), ("c", 1.0, "test", 0, None)]
    assert all(r.submission_date == d1 for r in out)
