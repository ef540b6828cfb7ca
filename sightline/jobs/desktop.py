"""Desktop jobs over ``desktop_clients_daily``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sightline.jobs.common import span_of
from sightline.plans import desktop as plan
from sightline.sources.tables import read_raw


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "desktop_clients_daily")


def desktop_last_seen_seed(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """State seeded from the 28 days ending ``run_date`` (default: the newest day)."""
    daily = daily_table(spark, data_dir)
    if run_date is None:
        _, run_date = span_of(daily, plan.DAY, None, None)
    return plan.last_seen_seed(daily, run_date)


def desktop_last_seen_backfill(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Desktop state of every day of the range, in one pass."""
    daily = daily_table(spark, data_dir)
    start, end = span_of(daily, plan.DAY, start, end)
    return plan.last_seen_backfill(daily, start, end)


def desktop_mau_by_dimensions(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Exact desktop metric cells of every day of the range, counted from the daily
    table without materialising the state."""
    daily = daily_table(spark, data_dir)
    start, end = span_of(daily, plan.DAY, start, end)
    return plan.mau_by_dimensions_from_daily(daily, start, end)


def desktop_mau_total(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Desktop daily totals of the six measures."""
    return plan.mau_total(desktop_mau_by_dimensions(spark, data_dir, start, end))


def desktop_profile_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary profile keys as signed 64-bit integers, one row per input row."""
    return plan.decode_profile_keys(daily_table(spark, data_dir))


def desktop_client_shards(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Shard of every desktop client out of ``n``."""
    return plan.client_shards(daily_table(spark, data_dir), n)


def desktop_sample_by_shard(spark: SparkSession, data_dir: str, n: int = 100, keep_below: int = 10) -> DataFrame:
    """The rows of clients in shards ``0 .. keep_below - 1`` of ``n``."""
    return plan.sample_by_shard(daily_table(spark, data_dir), n, keep_below)
