"""Cohorts: new profiles and how long they stay, returning engaged clients, and the signup funnel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.constants import WINDOW_DAYS
from sightline.plans import desktop as desktop_plan
from sightline.plans import mobile as mobile_plan

SIGNUP, CONFIRMATION, CONNECTION = "fxa_reg - created", "fxa_reg - complete", "sync - device_connected"


def _is_new():
    """Whether a daily row shows a reported product on the day its profile was created."""
    return mobile_plan.is_reported() & (F.col("profile_date") == F.col("submission_date"))


def _product():
    return mobile_plan.product_name(F.col("app_name"), F.col("os"))


def new_profiles(daily: DataFrame) -> DataFrame:
    """Clients per day and product whose profile was created that day."""
    new = daily.where(_is_new())
    return new.groupBy("submission_date", _product().alias("product")).agg(F.count(F.lit(1)).alias("new_profiles"))


def new_profile_retention(daily: DataFrame, end: dt.date) -> DataFrame:
    """Active clients of every cohort in every whole week after its first day, up to ``end``.

    A client joins the cohort of the first day on which it is a new profile, under that day's product. A week
    counts a client once: on its first active day in it. Weeks without activity have rows too.
    """
    by_client = Window.partitionBy("client_id")
    joined = F.min(F.when(_is_new(), F.struct(F.col("submission_date").alias("day"), _product().alias("product"))))
    rows = daily.select("client_id", "submission_date", joined.over(by_client).alias("cohort"))
    rows = rows.where(F.col("submission_date") >= F.col("cohort.day"))
    week = F.floor(F.datediff("submission_date", "cohort.day") / 7)
    before = F.lag("week").over(by_client.orderBy("submission_date"))
    rows = rows.withColumn("week", week).withColumn("before", before).where("before is null or before < week")
    active = rows.groupBy(
        F.col("cohort.day").alias("cohort_date"), F.col("cohort.product").alias("product"), "week"
    ).agg(F.count(F.lit(1)).alias("clients"))
    # At most one entry per week and cohort, so a cohort's weeks fit in a row.
    cohorts = active.groupBy("cohort_date", "product").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "clients"))).alias("clients")
    )
    weeks = F.floor((F.datediff(F.lit(end), "cohort_date") + 1) / 7)
    grid = cohorts.where(weeks > 0).select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), weeks - 1)).alias("week"))
    size, left = F.col("clients")[F.lit(0).cast("bigint")], F.coalesce(F.try_element_at("clients", "week"), F.lit(0))
    return grid.select(
        "cohort_date", "product", "week", size.alias("cohort_clients"), left.cast("bigint").alias("active_clients"),
        (left / size).alias("retention"),
    )


def engaged_retention(
    daily: DataFrame, start: dt.date, end: dt.date, window: int = WINDOW_DAYS, gap: int = 21
) -> DataFrame:
    """Per day and attribution source, engaged clients and how many were also engaged ``gap`` to
    ``window - 1`` days before."""
    rows = daily.where(F.col(desktop_plan.DAY).between(start - dt.timedelta(days=window - 1), end) & desktop_plan.visited_5_uri())
    rows = rows.select("client_id", F.col(desktop_plan.DAY).alias("submission_date"), F.col("attribution.source").alias("source"))
    rows = rows.dropDuplicates(["client_id", "submission_date"])
    earlier = Window.partitionBy("client_id").orderBy(F.unix_date("submission_date")).rangeBetween(1 - window, -gap)
    rows = rows.withColumn("retained", F.count(F.lit(1)).over(earlier) > 0).where(F.col("submission_date") >= F.lit(start))
    counts = rows.groupBy("submission_date", "source").agg(
        F.count(F.lit(1)).alias("active_clients"), F.count_if("retained").alias("retained_clients")
    )
    return counts.withColumn("retention", F.col("retained_clients") / F.col("active_clients"))


def signup_funnel(events: DataFrame, start: dt.date, end: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Signups per day, and how many of them confirmed the account and then connected a device within
    ``days`` days, the signup's day included.

    ``events`` has ``user_id, day, time, event_type``. An account signs up once, at its earliest signup.
    """
    steps = events.where(F.col("user_id").isNotNull() & F.col("event_type").isin(SIGNUP, CONFIRMATION, CONNECTION))

    def next_step(accounts: DataFrame, event_type: str, since: str, name: str) -> DataFrame:
        """The earliest event of a type at or after time ``since``, if it comes soon enough."""
        step = steps.where(F.col("event_type") == event_type).select("user_id", "day", "time")
        in_time = (F.col("time") >= F.col(since)) & (F.col("day") < F.date_add("signup_date", days))
        found = accounts.join(step, "user_id").where(in_time).groupBy("user_id").agg(F.min("time").alias(name))
        return accounts.join(found, "user_id", "left")

    first = F.min(F.struct("time", "day")).alias("first")
    accounts = steps.where(F.col("event_type") == SIGNUP).groupBy("user_id").agg(first).select(
        "user_id", F.col("first.day").alias("signup_date"), F.col("first.time").alias("signup")
    )
    accounts = accounts.where(F.col("signup_date").between(start, end))
    accounts = next_step(next_step(accounts, CONFIRMATION, "signup", "confirmation"), CONNECTION, "confirmation", "connection")
    return accounts.groupBy("signup_date").agg(
        F.count(F.lit(1)).alias("signups"), F.count("confirmation").alias("confirmed"), F.count("connection").alias("connected")
    )


def _habits(id_days: DataFrame, day: dt.date, window: int) -> DataFrame:
    """Each id seen in the ``window`` days up to ``day``: days since then, and how regularly it was active."""
    seen = id_days.where(F.col("day").between(day - dt.timedelta(days=window - 1), day)).groupBy("id").agg(
        F.max("day").alias("last"), F.min("day").alias("first"), F.count(F.lit(1)).alias("active_days")
    )
    return seen.select(
        "id", F.datediff(F.lit(day), "last").cast("bigint").alias("days_since_seen"),
        F.floor(F.log2(F.col("active_days"))).alias("regularity"), (F.datediff("last", "first") < window // 4).alias("recent"),
    )


def return_scores(id_days: DataFrame, day: dt.date, window: int = WINDOW_DAYS, trust: float = 20.0) -> DataFrame:
    """Per id seen in the ``window`` days up to ``day``: the probability that it is active again in the
    next ``window`` days, and whether it ``returned`` in them.

    The probability is the share of ids with the same habits that returned in the window that ends on ``day``, judged
    by what was known before it. Groups of habits are drawn towards the share of all ids that were last seen as
    long ago, and those towards the share of all, each with the weight of ``trust`` ids. ``id_days`` holds
    ``id`` and ``day`` without repeats; rows after ``day`` serve ``returned`` alone.
    """

    def with_outcome(known: dt.date) -> DataFrame:
        later = id_days.where((F.col("day") > F.lit(known)) & (F.col("day") <= F.lit(known + dt.timedelta(days=window))))
        later = later.select("id", F.lit(True).alias("returned")).distinct()
        return _habits(id_days, known, window).join(later, "id", "left").fillna(False, ["returned"])

    habits = ["days_since_seen", "regularity", "recent"]
    learned = with_outcome(day - dt.timedelta(days=window)).groupBy(*habits).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("back")
    )
    same_age, everyone = Window.partitionBy("days_since_seen"), Window.partitionBy(F.lit(0))  # over groups of habits

    def share(over, prior):
        return (F.sum("back").over(over) + trust * prior) / (F.sum("n").over(over) + trust)

    by_age = share(same_age, share(everyone, F.lit(0.5)))
    rates = learned.select(*habits, ((F.col("back") + trust * by_age) / (F.col("n") + trust)).alias("score"), by_age.alias("by_age"), share(everyone, F.lit(0.5)).alias("overall"))
    ages = rates.groupBy("days_since_seen").agg(F.max("by_age").alias("by_age"))
    overall = rates.agg(F.max("overall")).first()[0]
    scored = with_outcome(day).join(rates.select(*habits, "score"), habits, "left").join(ages, "days_since_seen", "left")
    score = F.coalesce("score", "by_age", F.lit(0.5 if overall is None else overall))
    return scored.select("id", "days_since_seen", "returned", score.alias("score"))
