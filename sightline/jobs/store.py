"""The datasets as stored tables: each job writes one partition per day and returns what it stored.

Jobs that share ``out_dir`` share their tables, so a one-day step continues from a state that a
backfill stored. Running a job again replaces exactly the days of its range, and a day
without rows ends up empty. Without ``out_dir`` a run gets a folder of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sightline.constants import ACCOUNT_CUTOVER_DAY, ACCOUNT_FIRST_REPORTED_DAY, MOBILE_FIRST_REPORTED_DAY
from sightline.jobs import accounts, desktop, mobile
from sightline.jobs.common import run_folder, span_of
from sightline.plans import desktop as desktop_plan
from sightline.sources import schemas
from sightline.sources.tables import days_between, read_days, write_days

DAY = "submission_date"
Date = dt.date | None


def _stored(rows: DataFrame, table: str, ddl: str, start: dt.date, end: dt.date, out_dir: str | None) -> DataFrame:
    spark = rows.sparkSession
    root = f"{run_folder(spark, table, out_dir)}/{table}"
    write_days(rows, root, DAY, days_between(start, end))
    return read_days(spark, root, ddl, DAY, start, end)


def mobile_clients_daily(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, out_dir: str | None = None) -> DataFrame:
    """One row per mobile client and day."""
    start, end = span_of(mobile.pings(spark, data_dir), "submission_date_s3", start, end)
    rows = mobile.mobile_clients_daily(spark, data_dir, start, end)
    return _stored(rows, "mobile_clients_daily", schemas.MOBILE_CLIENTS_DAILY, start, end, out_dir)


def mobile_last_seen_backfill(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, out_dir: str | None = None) -> DataFrame:
    """Mobile last-seen state of every day of the range."""
    start, end = span_of(mobile.pings(spark, data_dir), "submission_date_s3", start, end)
    rows = mobile.mobile_last_seen_backfill(spark, data_dir, start, end)
    return _stored(rows, "mobile_last_seen", schemas.MOBILE_LAST_SEEN, start, end, out_dir)


def mobile_mau_raw(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, out_dir: str | None = None) -> DataFrame:
    """Mobile metric cells of every reported day of the range."""
    start, end = span_of(mobile.pings(spark, data_dir), "submission_date_s3", start, end)
    start = max(start, MOBILE_FIRST_REPORTED_DAY)
    return _stored(mobile.mobile_mau_raw(spark, data_dir, start, end), "mobile_mau_raw", schemas.MOBILE_MAU_RAW, start, end, out_dir)


def desktop_last_seen_backfill(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, out_dir: str | None = None) -> DataFrame:
    """Desktop last-seen state of every day of the range."""
    start, end = span_of(desktop.daily_table(spark, data_dir), desktop_plan.DAY, start, end)
    rows = desktop.desktop_last_seen_backfill(spark, data_dir, start, end)
    return _stored(rows, "desktop_last_seen", schemas.DESKTOP_LAST_SEEN, start, end, out_dir)


def desktop_mau_by_dimensions(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, out_dir: str | None = None) -> DataFrame:
    """Desktop metric cells of every day of the range."""
    start, end = span_of(desktop.daily_table(spark, data_dir), desktop_plan.DAY, start, end)
    rows = desktop.desktop_mau_by_dimensions(spark, data_dir, start, end)
    return _stored(rows, "desktop_mau_by_dimensions", schemas.DESKTOP_MAU_BY_DIMENSIONS, start, end, out_dir)


def account_users_daily(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, out_dir: str | None = None) -> DataFrame:
    """One row per account and day of active events."""
    start, end = accounts.live_span(spark, data_dir, start, end)
    rows = accounts.account_users_daily(spark, data_dir, start, end)
    return _stored(rows, "account_users_daily", schemas.ACCOUNT_USERS_DAILY, start, end, out_dir)


def account_last_seen_backfill(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, out_dir: str | None = None) -> DataFrame:
    """Live account state of every day of the range."""
    start, end = accounts.live_span(spark, data_dir, start, end)
    rows = accounts.account_last_seen_backfill(spark, data_dir, start, end)
    return _stored(rows, "account_last_seen", schemas.ACCOUNT_LAST_SEEN, start, end, out_dir)


def export_users_daily(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, out_dir: str | None = None) -> DataFrame:
    """One row per account and day of the historical export."""
    start, end = accounts.export_span(spark, data_dir, start, end)
    rows = accounts.export_users_daily(spark, data_dir, start, end)
    return _stored(rows, "export_users_daily", schemas.ACCOUNT_USERS_DAILY, start, end, out_dir)


def export_last_seen_backfill(spark: SparkSession, data_dir: str, start: Date = None, end: Date = None, out_dir: str | None = None) -> DataFrame:
    """State of the historical export on every day of the range."""
    start, end = accounts.export_span(spark, data_dir, start, end)
    rows = accounts.export_last_seen_backfill(spark, data_dir, start, end)
    return _stored(rows, "export_last_seen", schemas.ACCOUNT_LAST_SEEN, start, end, out_dir)


def account_mau_raw(spark: SparkSession, data_dir: str, cutover: dt.date = ACCOUNT_CUTOVER_DAY, out_dir: str | None = None) -> DataFrame:
    """Account metric cells, from history before the cutover and live activity from it on."""
    start = max(accounts.export_span(spark, data_dir, None, cutover)[0], ACCOUNT_FIRST_REPORTED_DAY)
    end = accounts.live_span(spark, data_dir, cutover, None)[1]
    return _stored(accounts.account_mau_raw(spark, data_dir, cutover), "account_mau_raw", schemas.ACCOUNT_MAU_RAW, start, end, out_dir)
