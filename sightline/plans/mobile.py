"""Mobile family: core pings -> clients daily -> last-seen state -> metric cells -> product totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.constants import (
    CANARY_CLIENT_ID,
    ID_BUCKETS,
    MOBILE_APP_RENAMES,
    MOBILE_APPS,
    MOBILE_APPS_WITH_OS_SUFFIX,
    MOBILE_FIRST_REPORTED_DAY,
    MOBILE_OSES,
    TIER1_CODES,
)
from sightline.functions.ids import id_bucket
from sightline.operators.counts import active_user_counts, age_measures, segment_totals, trailing_window_counts
from sightline.operators.dedup import dedup_latest
from sightline.operators.last_seen import advance_last_seen_dates, backfill_last_seen
from sightline.operators.mode import rollup_with_modes
from sightline.operators.rollup import in_counter_range, safe_unix_date

# Modal dimensions of the daily rollup: output name and the ping field it comes from.
DIMENSIONS = {
    "app_name": "app_name",
    "os": "os",
    "country": "metadata.geo_country",
    "city": "metadata.geo_city",
    "app_build_id": "metadata.app_build_id",
    "normalized_channel": "metadata.normalized_channel",
    "locale": "locale",
    "osversion": "osversion",
    "device": "device",
    "arch": "arch",
    "default_search": "default_search",
    "distribution_id": "distribution_id",
    "campaign": "campaign",
    "campaign_id": "campaign_id",
    "default_browser": "default_browser",
    "show_tracker_stats_share": "show_tracker_stats_share",
    "metadata_app_version": "metadata_app_version",
    "bug_1501329_affected": "bug_1501329_affected",
}
# The dimensions that name a product, and those of the metric cells.
PRODUCT_DIMENSIONS = ("app_name", "os")
CELL_DIMENSIONS = (*PRODUCT_DIMENSIONS, "normalized_channel", "campaign", "country", "distribution_id")
COUNTERS = ("sessions", "durations", "flash_usage")
DAILY_PAYLOAD = ["client_id", "profile_date", *COUNTERS, *DIMENSIONS]
PING_DEDUP_KEYS = ["submission_date_s3", "client_id", "metadata.document_id"]
# Copies of a ping that share its timestamp are ranked by these fields, so the kept
# copy is the same on every run and for every split of the input.
PING_TIE_BREAK = [
    "sessions",
    "durations",
    "flash_usage",
    "profile_date",
    "app_name",
    "os",
    "locale",
    "osversion",
    "device",
    "arch",
    "default_search",
    "distribution_id",
    "campaign",
    "campaign_id",
    "metadata_app_version",
    "default_browser",
    "show_tracker_stats_share",
    "bug_1501329_affected",
    "metadata.geo_country",
    "metadata.geo_city",
    "metadata.app_build_id",
    "metadata.normalized_channel",
    "experiments",
]


def _gen(generated_time: Column | None) -> Column:
    return generated_time if generated_time is not None else F.localtimestamp()


def _in_range(df: DataFrame, day: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(day) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(day) <= F.lit(end))
    return df


def dedup_pings(pings: DataFrame) -> DataFrame:
    """Newest copy of each ping: one row per (client id as sent, day, document id).

    NULL document ids form one group per client id and day; pings without a client id
    are dropped. Copies resent on a later day fall in that day's group.
    """
    with_id = pings.where(F.col("client_id").isNotNull())
    return dedup_latest(with_id, [F.col(k) for k in PING_DEDUP_KEYS], [F.col("metadata.timestamp")], [F.col(c) for c in PING_TIE_BREAK])


def counted_pings(
    pings: DataFrame, start: dt.date | None = None, end: dt.date | None = None, canary: str = CANARY_CLIENT_ID
) -> DataFrame:
    """The pings of ``[start, end]`` with a client id other than the canary's, copies included.

    The canary is a hot key, so it is removed before any shuffle.
    """
    p = _in_range(pings, "submission_date_s3", start, end)
    return p.where(F.col("client_id").isNotNull() & (F.lower(F.col("client_id")) != F.lit(canary)))


def kept_pings(
    pings: DataFrame, start: dt.date | None = None, end: dt.date | None = None, canary: str = CANARY_CLIENT_ID
) -> DataFrame:
    """The pings the daily rollup counts: a client id, not the canary, newest copy only.

    Client ids are still as sent.
    """
    return dedup_pings(counted_pings(pings, start, end, canary))


def clients_daily(
    pings: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    generated_time: Column | None = None,
    canary: str = CANARY_CLIENT_ID,
    dimensions: Sequence[str] = tuple(DIMENSIONS),
) -> DataFrame:
    """One row per (day, lower-case client id): guarded counter sums, earliest profile
    date, and the most frequent value of every dimension (ties to the value whose
    first ping came earliest).

    Jobs that need only some of the dimensions name those in ``dimensions``.

    Pings are deduplicated on the id as sent, then ids are lower-cased, so pings sent
    as 'A' and 'a' merge and all count.
    """
    # Copies that differ in experiments alone give the same rollup, so that column isn't read.
    tie_break = [c for c in PING_TIE_BREAK if c != "experiments"]
    # The only shuffle: copies, days and later the state all lie within a lower-case id.
    p = counted_pings(pings, start, end, canary).withColumn("_id", F.lower("client_id")).repartition("_id")
    kept = dedup_latest(p, ["_id", *PING_DEDUP_KEYS], ["metadata.timestamp"], tie_break)
    flat = kept.select(
        F.col("_id").alias("client_id"),
        F.col("submission_date_s3").alias("submission_date"),
        F.col("metadata.timestamp").alias("_ts"),
        "profile_date",
        *COUNTERS,
        *[F.col(DIMENSIONS[name]).alias(name) for name in dimensions],
    )
    rolled = rollup_with_modes(
        flat,
        ["client_id", "submission_date"],
        list(dimensions),
        "_ts",
        tie="earliest",
        sums={c: F.when(in_counter_range(c), F.col(c)) for c in COUNTERS},
        mins={"profile_date": F.col("profile_date")},
    )
    return rolled.select(
        "submission_date",
        _gen(generated_time).alias("generated_time"),
        "client_id",
        safe_unix_date(F.col("profile_date")).alias("profile_date"),
        *COUNTERS,
        *dimensions,
    )


def last_seen_seed(daily: DataFrame, seed_day: dt.date, tier1: tuple = TIER1_CODES, generated_time=None) -> DataFrame:
    """State of the first day: every daily row of ``seed_day``, tier-1 date set when its
    (modal) country is a tier-1 code."""
    day = F.lit(seed_day)
    rows = daily.where(F.col("submission_date") == day)
    return rows.select(
        day.alias("submission_date"),
        _gen(generated_time).alias("generated_time"),
        day.alias("date_last_seen"),
        F.when(F.col("country").isin(list(tier1)), day).alias("date_last_seen_in_tier1_country"),
        *DAILY_PAYLOAD,
    )


def last_seen_backfill(
    daily: DataFrame, start: dt.date, end: dt.date, tier1: tuple = TIER1_CODES, generated_time=None
) -> DataFrame:
    """State of every day in ``[start, end]``: clients with a daily row in the trailing 28
    days, their newest row, the day of it and the newest day with a tier-1 country."""
    rows = daily.drop("generated_time").withColumnRenamed("submission_date", "date_last_seen")
    state = backfill_last_seen(
        rows,
        "client_id",
        "date_last_seen",
        start,
        end,
        criteria={"date_last_seen_in_tier1_country": F.col("country").isin(list(tier1))},
    )
    return state.select(
        "submission_date",
        _gen(generated_time).alias("generated_time"),
        "date_last_seen",
        "date_last_seen_in_tier1_country",
        *DAILY_PAYLOAD,
    )


def last_seen_step(
    daily_day: DataFrame, prev_state: DataFrame, run_date: dt.date, tier1: tuple = TIER1_CODES, generated_time=None
) -> DataFrame:
    """State of ``run_date`` from the daily rows of that day and the state of the day before."""
    return advance_last_seen_dates(
        daily_day.where(F.col("submission_date") == F.lit(run_date)),
        prev_state,
        "client_id",
        run_date,
        criteria={"date_last_seen_in_tier1_country": F.col("country").isin(list(tier1))},
        generated_time=generated_time,
    )


def product_name(app: Column, os: Column) -> Column:
    """One clean product name per app: the OS is appended where an app exists on both."""
    out = F.when(app.isin(list(MOBILE_APPS_WITH_OS_SUFFIX)), F.concat(app, F.lit(" "), os))
    for src, dst in MOBILE_APP_RENAMES.items():
        out = out.when(app == F.lit(src), F.lit(dst))
    return out.otherwise(app)


def is_reported() -> Column:
    """Whether a daily row's app and OS belong to a reported product."""
    return F.col("app_name").isin(list(MOBILE_APPS)) & F.col("os").isin(list(MOBILE_OSES))


def mau_raw(
    state: DataFrame,
    first_day: dt.date = MOBILE_FIRST_REPORTED_DAY,
    buckets: int = ID_BUCKETS,
    generated_time=None,
) -> DataFrame:
    """Metric cells: exact mau / wau / dau of allowed products per day, id bucket,
    product, channel, campaign, country and distribution."""
    s = state.where(
        F.col("app_name").isin(list(MOBILE_APPS))
        & F.col("os").isin(list(MOBILE_OSES))
        & (F.col("submission_date") >= F.lit(first_day))
    )
    cells = active_user_counts(
        s,
        [
            "submission_date",
            id_bucket("client_id", buckets).alias("id_bucket"),
            product_name(F.col("app_name"), F.col("os")).alias("product"),
            "normalized_channel",
            "campaign",
            "country",
            "distribution_id",
        ],
        age_measures("submission_date", {"": "date_last_seen"}),
    )
    return cells.select(
        "submission_date",
        _gen(generated_time).alias("generated_time"),
        "mau",
        "wau",
        "dau",
        "id_bucket",
        "product",
        "normalized_channel",
        "campaign",
        "country",
        "distribution_id",
    )


def mau_by_dimensions(cells: DataFrame) -> DataFrame:
    """The metric cells as consumers read them, without the run timestamp."""
    return cells.drop("generated_time")


def mau_by_product(cells: DataFrame, tier1: tuple = TIER1_CODES) -> DataFrame:
    """mau / wau / dau per day and product, with subtotals over tier-1 country cells."""
    totals = segment_totals(
        cells,
        ["submission_date", "product"],
        ["mau", "wau", "dau"],
        {"tier1": F.col("country").isin(list(tier1))},
    )
    return totals.select("submission_date", "product", "mau", "wau", "dau", "tier1_mau", "tier1_wau", "tier1_dau")


def last_seen_continue(
    daily: DataFrame, prev_state: DataFrame, start: dt.date, end: dt.date, tier1: tuple = TIER1_CODES, generated_time=None
) -> DataFrame:
    """State of ``[start, end]`` continued from the stored state of ``start - 1``; only
    daily rows from ``start`` on are read."""
    rows = daily.drop("generated_time").withColumnRenamed("submission_date", "date_last_seen")
    carried = prev_state.drop("submission_date", "generated_time")
    state = backfill_last_seen(
        rows,
        "client_id",
        "date_last_seen",
        start,
        end,
        criteria={"date_last_seen_in_tier1_country": F.col("country").isin(list(tier1))},
        carried=carried,
    )
    return state.select(
        "submission_date",
        _gen(generated_time).alias("generated_time"),
        "date_last_seen",
        "date_last_seen_in_tier1_country",
        *DAILY_PAYLOAD,
    )


def mau_raw_from_daily(
    daily: DataFrame,
    start: dt.date,
    end: dt.date,
    first_day: dt.date = MOBILE_FIRST_REPORTED_DAY,
    buckets: int = ID_BUCKETS,
    generated_time=None,
) -> DataFrame:
    """The metric cells of :func:`mau_raw` straight from the daily rollup, without building
    the state: rows are counted per cell before they are spread over their days."""
    rows = daily.drop("generated_time").withColumnRenamed("submission_date", "_day")
    cells = trailing_window_counts(
        rows,
        "client_id",
        "_day",
        max(start, first_day),
        end,
        groups={
            "id_bucket": id_bucket("client_id", buckets),
            "product": product_name(F.col("app_name"), F.col("os")),
            "normalized_channel": F.col("normalized_channel"),
            "campaign": F.col("campaign"),
            "country": F.col("country"),
            "distribution_id": F.col("distribution_id"),
        },
        keep=F.col("app_name").isin(list(MOBILE_APPS)) & F.col("os").isin(list(MOBILE_OSES)),
    )
    return cells.select(
        "submission_date",
        _gen(generated_time).alias("generated_time"),
        "mau",
        "wau",
        "dau",
        "id_bucket",
        "product",
        "normalized_channel",
        "campaign",
        "country",
        "distribution_id",
    )
