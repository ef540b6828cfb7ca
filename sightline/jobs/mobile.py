"""Mobile jobs over ``mobile_core_pings``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.constants import CANARY_CLIENT_ID, MOBILE_FIRST_REPORTED_DAY, MOBILE_SEED_DAY, WINDOW_DAYS
from sightline.jobs.common import span_of
from sightline.plans import mobile as plan
from sightline.sources.tables import read_raw


def pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "mobile_core_pings")


def mobile_ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings without resent copies: the newest copy per (client id as sent, day, document id)."""
    return plan.dedup_pings(pings(spark, data_dir))


def mobile_clients_daily(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    dimensions: Sequence[str] = tuple(plan.DIMENSIONS),
) -> DataFrame:
    """One row per mobile client and day (deduplicated, guarded sums, modal dimensions)."""
    return plan.clients_daily(pings(spark, data_dir), start, end, dimensions=dimensions)


def mobile_last_seen_seed(spark: SparkSession, data_dir: str, seed_day: dt.date = MOBILE_SEED_DAY) -> DataFrame:
    """State of the seed day, read from that day's pings only."""
    daily = plan.clients_daily(pings(spark, data_dir), seed_day, seed_day)
    return plan.last_seen_seed(daily, seed_day)


def state_range(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    p = pings(spark, data_dir)
    start, end = span_of(p, "submission_date_s3", start, end)
    low = start - dt.timedelta(days=WINDOW_DAYS - 1)
    return plan.last_seen_backfill(plan.clients_daily(p, low, end), start, end)


def mobile_last_seen_backfill(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Mobile last-seen state of every day of the range, in one pass."""
    return state_range(spark, data_dir, start, end)


def mobile_mau_raw(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Exact mobile metric cells of every reported day of the range, counted from the
    daily rollup without materialising the state."""
    p = pings(spark, data_dir)
    lo, hi = span_of(p, "submission_date_s3", start, end)
    lo = max(lo, MOBILE_FIRST_REPORTED_DAY)
    daily = plan.clients_daily(p, lo - dt.timedelta(days=WINDOW_DAYS - 1), hi, dimensions=plan.CELL_DIMENSIONS)
    return plan.mau_raw_from_daily(daily, lo, hi)


def mobile_mau_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric cells without their run timestamp."""
    return plan.mau_by_dimensions(mobile_mau_raw(spark, data_dir))


def mobile_mau_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """mau / wau / dau per day and product, with tier-1 subtotals."""
    return plan.mau_by_product(plan.mau_by_dimensions(mobile_mau_raw(spark, data_dir)))


def mobile_active_clients_on_day(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Exact mau / wau / dau of all mobile clients on one run date, straight from the pings.

    Only the 28 days of pings that can matter are read. The count needs each client's
    newest day only, and deduplicating resent pings never removes a (client, day), so
    the clients' newest days come from one partial aggregate over the pings: no rollup,
    no state, one small shuffle.
    """
    p = pings(spark, data_dir)
    if run_date is None:
        _, run_date = span_of(p, "submission_date_s3", None, None)
    low = run_date - dt.timedelta(days=WINDOW_DAYS - 1)
    counted = p.where(
        (F.col("submission_date_s3") >= F.lit(low))
        & (F.col("submission_date_s3") <= F.lit(run_date))
        & F.col("client_id").isNotNull()
        & (F.lower(F.col("client_id")) != F.lit(CANARY_CLIENT_ID))
    )
    latest = counted.groupBy(F.lower("client_id").alias("client_id")).agg(
        F.max("submission_date_s3").alias("last_day")
    )
    age = F.datediff(F.lit(run_date), F.col("last_day"))
    return latest.agg(
        F.count_if(age < 28).cast("long").alias("mau"),
        F.count_if(age < 7).cast("long").alias("wau"),
        F.count_if(age < 1).cast("long").alias("dau"),
    ).select(F.lit(run_date).alias("submission_date"), "mau", "wau", "dau")
