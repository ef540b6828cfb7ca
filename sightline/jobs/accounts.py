"""Account jobs over the auth, content and bounce logs and the historical export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.constants import ACCOUNT_CUTOVER_DAY, PASSIVE_EVENT_TYPES, WINDOW_DAYS
from sightline.functions.ids import utc_day
from sightline.jobs.common import day_before, span_of
from sightline.plans import accounts as plan
from sightline.sources.tables import read_raw


#: Days before a state's first day that it depends on.
LOOK_BACK = dt.timedelta(days=WINDOW_DAYS - 1)


def logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_raw(spark, data_dir, "account_auth_log"),
        read_raw(spark, data_dir, "account_bounce_log"),
        read_raw(spark, data_dir, "account_content_log"),
    )


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "account_event_export")


def account_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three logs conformed to one flat event schema and stacked."""
    return plan.all_events(*logs(spark, data_dir))


def account_users_daily(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """One row per account and UTC day of active events."""
    return plan.live_users_daily(account_all_events(spark, data_dir), start, end)


def export_users_daily(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """One row per account and day of the historical export."""
    return plan.export_users_daily(export_table(spark, data_dir), start, end)


def live_span(spark: SparkSession, data_dir: str, start=None, end=None) -> tuple[dt.date, dt.date]:
    """First and last day with an active event in the live logs, where not given. No rollup is built for it."""
    active = plan.active_events(account_all_events(spark, data_dir))
    return span_of(active.select(utc_day("submission_timestamp").alias("day")), "day", start, end)


def export_span(spark: SparkSession, data_dir: str, start=None, end=None) -> tuple[dt.date, dt.date]:
    """First and last day with an active event in the historical export, where not given."""
    return span_of(plan.active_events(export_table(spark, data_dir)), "event_date", start, end)


def live_state(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    start, end = live_span(spark, data_dir, start, end)
    return plan.last_seen_backfill(account_users_daily(spark, data_dir, start - LOOK_BACK, end), start, end)


def export_state(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    start, end = export_span(spark, data_dir, start, end)
    return plan.last_seen_backfill(export_users_daily(spark, data_dir, start - LOOK_BACK, end), start, end)


def account_last_seen_backfill(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Account last-seen state of every day of the live logs."""
    return live_state(spark, data_dir, start, end)


def export_last_seen_backfill(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Last-seen state of every day of the historical export."""
    return export_state(spark, data_dir, start, end)


def account_state_spliced(
    spark: SparkSession, data_dir: str, cutover: dt.date = ACCOUNT_CUTOVER_DAY
) -> DataFrame:
    """Export state before the cutover and live state from it on, as one table."""
    history = export_state(spark, data_dir, end=day_before(cutover))
    live = live_state(spark, data_dir, start=cutover)
    return plan.spliced_state(history, live, cutover)


def account_mau_raw(spark: SparkSession, data_dir: str, cutover: dt.date = ACCOUNT_CUTOVER_DAY) -> DataFrame:
    """Exact account metric cells, spliced from history and live activity, counted from
    the two daily rollups without materialising either state."""
    history = export_users_daily(spark, data_dir)
    live = account_users_daily(spark, data_dir)
    return plan.mau_raw_from_daily(history, export_span(spark, data_dir), live, live_span(spark, data_dir), cutover)


def account_mau_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account metric cells with country names recoded to codes."""
    return plan.mau_by_dimensions(account_mau_raw(spark, data_dir))


def account_mau_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account actives per day with tier-1 subtotals."""
    return plan.mau_total(account_mau_by_dimensions(spark, data_dir))


def account_tier1_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: tier-1 event count and flag."""
    return plan.tier1_flags(account_all_events(spark, data_dir))


def account_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and distinct users per log and event type, with the passive marker."""
    events = plan.all_events(*logs(spark, data_dir), with_log=True)
    counts = events.groupBy(
        "log", utc_day("submission_timestamp").alias("day"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    passive = F.coalesce(F.col("event_type").isin(list(PASSIVE_EVENT_TYPES)), F.lit(False))
    return counts.select("log", "day", "event_type", "events", "users", passive.alias("passive"))


def account_log_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late log entries arrive, per log and UTC event day."""
    auth, bounce, content = logs(spark, data_dir)
    frames = [
        df.select(F.lit(name).alias("log"), "timestamp", "receiveTimestamp")
        for name, df in (("auth", auth), ("bounce", bounce), ("content", content))
    ]
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    lag_us = F.unix_micros("receiveTimestamp") - F.unix_micros("timestamp")
    return rows.groupBy("log", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(lag_us > 3600 * 1_000_000).cast("long").alias("late_1h"),
        F.count_if(lag_us > 86400 * 1_000_000).cast("long").alias("late_1d"),
        (F.max(lag_us) / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )
