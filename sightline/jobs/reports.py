"""Report jobs: rankings, experiments, data quality, cross-family tables and estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.constants import ACCOUNT_CUTOVER_DAY, CANARY_CLIENT_ID, MOBILE_FIRST_REPORTED_DAY
from sightline.jobs import accounts as account_jobs
from sightline.jobs import desktop as desktop_jobs
from sightline.jobs import mobile as mobile_jobs
from sightline.jobs.common import span_of
from sightline.plans import accounts as accounts_plan
from sightline.plans import desktop as desktop_plan
from sightline.plans import mobile as mobile_plan
from sightline.plans import reports as plan

# Experiment keys of the flattened view and their column names.
EXPERIMENT_COLUMNS = {
    "search-bar-layout": "search_bar_layout",
    "onboarding-cards": "onboarding_cards",
    "tab-tray-v2": "tab_tray_v2",
    "sync-nudge": "sync_nudge",
    "dark-theme": "dark_theme",
}


def mobile_top_devices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most mobile clients each day."""
    return plan.top_by_day(mobile_jobs.mobile_clients_daily(spark, data_dir, dimensions=["device"]), "device", k)


def mobile_experiment_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen experiment keys of every ping as columns."""
    return plan.flatten_experiments(mobile_jobs.pings(spark, data_dir), EXPERIMENT_COLUMNS)


def mobile_experiment_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct mobile clients per day, experiment and branch."""
    return plan.experiment_enrollment(mobile_plan.kept_pings(mobile_jobs.pings(spark, data_dir)))


def mobile_ping_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and cleaning rule, pings or values the daily rollup leaves out."""
    return plan.ping_rejects(mobile_jobs.pings(spark, data_dir))


def client_modal_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mobile client's most frequent daily country over its whole history."""
    return plan.modal_country_per_client(mobile_jobs.mobile_clients_daily(spark, data_dir, dimensions=["country"]))


def entity_id_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable id bucket of every desktop client, mobile client and account."""
    desktop = desktop_jobs.daily_table(spark, data_dir).select(F.col("client_id").alias("id"))
    pings = mobile_jobs.pings(spark, data_dir)
    mobile = pings.where(F.col("client_id").isNotNull()).select(F.lower("client_id").alias("id")).where(
        F.col("id") != F.lit(CANARY_CLIENT_ID)
    )
    live = accounts_plan.active_events(account_jobs.account_all_events(spark, data_dir)).select(F.col("user_id").alias("id"))
    export = accounts_plan.active_events(account_jobs.export_table(spark, data_dir)).select(F.col("user_id").alias("id"))
    return plan.entity_buckets({"desktop": desktop, "mobile": mobile, "account": live.unionByName(export)})


def all_products_mau_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and 28-day actives by country code for all three families."""
    return (
        plan.by_country("desktop", desktop_jobs.desktop_mau_by_dimensions(spark, data_dir))
        .unionByName(plan.by_country("mobile", mobile_jobs.mobile_mau_by_dimensions(spark, data_dir)))
        .unionByName(plan.by_country("account", account_jobs.account_mau_by_dimensions(spark, data_dir)))
    )


def product_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """dau / mau and wau / mau per family, product and day."""
    return (
        plan.stickiness("desktop", desktop_jobs.desktop_mau_total(spark, data_dir), F.lit("desktop"))
        .unionByName(plan.stickiness("mobile", mobile_jobs.mobile_mau_by_product(spark, data_dir), F.col("product")))
        .unionByName(plan.stickiness("account", account_jobs.account_mau_total(spark, data_dir), F.lit("account")))
    )


def mobile_mau_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile mau per day and product with a 95% interval from the id buckets."""
    return plan.bucket_intervals(mobile_jobs.mobile_mau_by_dimensions(spark, data_dir))


def desktop_mau_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Desktop mau per day with a 95% interval from the spread of the 20 id buckets."""
    return plan.bucket_intervals(desktop_jobs.desktop_mau_by_dimensions(spark, data_dir), by=("submission_date",))


def account_mau_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account mau per day with a 95% interval from the spread of the 20 id buckets."""
    return plan.bucket_intervals(account_jobs.account_mau_by_dimensions(spark, data_dir), by=("submission_date",))


def mobile_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of per-client daily durations, each day."""
    return plan.duration_quantiles(mobile_jobs.mobile_clients_daily(spark, data_dir, dimensions=[]))


def mobile_client_days_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct mobile clients and exact client-days per country."""
    return plan.client_days_approx(mobile_jobs.mobile_clients_daily(spark, data_dir, dimensions=["country"]))


def desktop_mau_approx(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Approximate desktop actives per day from per-day sketches."""
    daily = desktop_jobs.daily_table(spark, data_dir)
    start, end = span_of(daily, desktop_plan.DAY, start, end)
    return plan.desktop_mau_approx(daily, start, end)


def mobile_mau_approx(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Approximate mobile actives per day and product from per-day sketches."""
    p = mobile_jobs.pings(spark, data_dir)
    lo, hi = span_of(p, "submission_date_s3", start, end)
    start = max(lo, MOBILE_FIRST_REPORTED_DAY)
    daily = mobile_plan.clients_daily(p, start - dt.timedelta(days=27), hi, dimensions=mobile_plan.PRODUCT_DIMENSIONS)
    return plan.mobile_mau_approx(daily, start, hi)


def account_mau_approx_by_country(
    spark: SparkSession, data_dir: str, start: dt.date = ACCOUNT_CUTOVER_DAY, end: dt.date | None = None
) -> DataFrame:
    """Approximate account mau and dau per day and raw country, from the live rollup."""
    daily = account_jobs.account_users_daily(spark, data_dir)
    _, end = span_of(daily, "submission_date", start, end)
    return plan.account_mau_approx_by_country(daily, start, end)
