"""Desktop family: clients daily -> last-seen state with day counters -> cells -> totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.constants import ID_BUCKETS, VISITED_URI_THRESHOLD
from sightline.functions.ids import decode_int64, id_bucket, shard_by_id128
from sightline.operators.counts import active_user_counts, age_measures, segment_totals, trailing_window_counts
from sightline.operators.dedup import drop_exact_copies
from sightline.operators.last_seen import advance_days_since, backfill_last_seen, seed_from_window

DAY = "submission_date_s3"
URI_COUNT = "scalar_parent_browser_engagement_total_uri_count_sum"
PAYLOAD = [
    "client_id",
    "active_hours_sum",
    "attribution",
    "country",
    "distribution_id",
    URI_COUNT,
    "profile_key",
    "client_id_bytes",
]
MEASURES = ["mau", "wau", "dau", "visited_5_uri_mau", "visited_5_uri_wau", "visited_5_uri_dau"]


def visited_5_uri(threshold: int = VISITED_URI_THRESHOLD) -> Column:
    """The engagement criterion: enough pages visited that day (a NULL count never qualifies)."""
    return F.col(URI_COUNT) >= threshold


def distinct_daily(daily: DataFrame) -> DataFrame:
    """One row per (client, day): rows sharing both are exact copies."""
    return drop_exact_copies(daily, ["client_id", DAY])


def payload_of(daily: DataFrame) -> list[str]:
    """Payload columns in table order, so columns added upstream flow through."""
    return [c for c in daily.columns if c != DAY]


def last_seen_seed(daily: DataFrame, run_date: dt.date, generated_time: Column | None = None) -> DataFrame:
    """Newest row per client in the 28 days ending ``run_date``, with the day it was seen."""
    newest = seed_from_window(distinct_daily(daily), "client_id", DAY, run_date)
    gen = generated_time if generated_time is not None else F.localtimestamp()
    return newest.select(
        F.lit(run_date).alias("submission_date"),
        gen.alias("generated_time"),
        F.col(DAY).alias("last_seen_date"),
        *payload_of(daily),
    )


def last_seen_backfill(daily: DataFrame, start: dt.date, end: dt.date, threshold: int = VISITED_URI_THRESHOLD) -> DataFrame:
    """State of every day in ``[start, end]``: each client's newest row in the trailing 28
    days, ``days_since_seen`` and ``days_since_visited_5_uri``."""
    state = backfill_last_seen(
        distinct_daily(daily), "client_id", DAY, start, end, criteria={"_visited": visited_5_uri(threshold)}
    )
    return state.select(
        "submission_date",
        *payload_of(daily),
        F.datediff(F.col("submission_date"), F.col(DAY)).cast("long").alias("days_since_seen"),
        F.datediff(F.col("submission_date"), F.col("_visited")).cast("long").alias("days_since_visited_5_uri"),
    )


def last_seen_step(
    daily: DataFrame, prev_state: DataFrame, run_date: dt.date, threshold: int = VISITED_URI_THRESHOLD
) -> DataFrame:
    """State of ``run_date`` from that day's daily rows and the state of the day before.

    Columns are matched by name: a column new in the daily table appears after the
    existing payload and is NULL on carried rows.
    """
    today = distinct_daily(daily.where(F.col(DAY) == F.lit(run_date))).drop(DAY)
    return advance_days_since(
        today, prev_state, "client_id", run_date, criteria={"days_since_visited_5_uri": visited_5_uri(threshold)}
    )


def mau_by_dimensions(state: DataFrame, buckets: int = ID_BUCKETS) -> DataFrame:
    """Exact active counts, overall and engaged, by day, id bucket and attribution dimensions."""
    s = state.where(F.col("client_id").isNotNull())
    cells = active_user_counts(
        s,
        [
            "submission_date",
            id_bucket("client_id", buckets).alias("id_bucket"),
            F.col("attribution.source").alias("source"),
            F.col("attribution.medium").alias("medium"),
            F.col("attribution.campaign").alias("campaign"),
            F.col("attribution.content").alias("content"),
            "country",
            "distribution_id",
        ],
        age_measures(
            "submission_date",
            {"": "days_since_seen", "visited_5_uri_": "days_since_visited_5_uri"},
            as_dates=False,
        ),
    )
    return cells.select(
        "submission_date", *MEASURES, "id_bucket", "source", "medium", "campaign", "content", "country", "distribution_id"
    )


def mau_total(cells: DataFrame) -> DataFrame:
    """The six measures summed over all of a day's cells."""
    return segment_totals(cells, ["submission_date"], MEASURES)


def decode_profile_keys(daily: DataFrame) -> DataFrame:
    """The 8-byte binary profile keys as signed ``bigint`` keys; any other length fails."""
    return daily.select(DAY, "client_id", decode_int64("profile_key", "profile_key").alias("profile_key"))


def client_shards(daily: DataFrame, n: int = 100) -> DataFrame:
    """Shard of every client from its 16-byte id, signed-halves form and unsigned form."""
    clients = daily.select("client_id", "client_id_bytes").dropDuplicates(["client_id"])
    return clients.select(
        "client_id",
        shard_by_id128("client_id_bytes", n).alias("shard"),
        shard_by_id128("client_id_bytes", n, unsigned=True).alias("shard_unsigned"),
    )


def sample_by_shard(daily: DataFrame, n: int = 100, keep_below: int = 10) -> DataFrame:
    """Every row of the clients whose shard is below ``keep_below``: a stable sample.

    The shard depends only on the id, so a client is in or out on every day and run,
    and the filter needs no shuffle.
    """
    return daily.where(shard_by_id128("client_id_bytes", n) < keep_below)


def last_seen_continue(
    daily: DataFrame, prev_state: DataFrame, start: dt.date, end: dt.date, threshold: int = VISITED_URI_THRESHOLD
) -> DataFrame:
    """State of ``[start, end]`` continued from the stored state of ``start - 1``; only
    daily rows from ``start`` on are read. Counters are turned back into dates first."""
    carried = prev_state.select(
        F.date_sub(F.col("submission_date"), F.col("days_since_seen").cast("int")).alias(DAY),
        *[c for c in prev_state.columns if c not in ("submission_date", "days_since_seen", "days_since_visited_5_uri")],
        F.date_sub(F.col("submission_date"), F.col("days_since_visited_5_uri").cast("int")).alias("_visited"),
    )
    state = backfill_last_seen(
        distinct_daily(daily),
        "client_id",
        DAY,
        start,
        end,
        criteria={"_visited": visited_5_uri(threshold)},
        carried=carried,
    )
    return state.select(
        "submission_date",
        *payload_of(daily),
        F.datediff(F.col("submission_date"), F.col(DAY)).cast("long").alias("days_since_seen"),
        F.datediff(F.col("submission_date"), F.col("_visited")).cast("long").alias("days_since_visited_5_uri"),
    )


def mau_by_dimensions_from_daily(
    daily: DataFrame, start: dt.date, end: dt.date, buckets: int = ID_BUCKETS, threshold: int = VISITED_URI_THRESHOLD
) -> DataFrame:
    """The metric cells of :func:`mau_by_dimensions` straight from the daily table, without
    building the state: rows are counted per cell before they are spread over their days."""
    rows = distinct_daily(daily).where(F.col("client_id").isNotNull())
    cells = trailing_window_counts(
        rows,
        "client_id",
        DAY,
        start,
        end,
        groups={
            "id_bucket": id_bucket("client_id", buckets),
            "source": F.col("attribution.source"),
            "medium": F.col("attribution.medium"),
            "campaign": F.col("attribution.campaign"),
            "content": F.col("attribution.content"),
            "country": F.col("country"),
            "distribution_id": F.col("distribution_id"),
        },
        criteria={"visited_5_uri_": visited_5_uri(threshold)},
    )
    return cells.select(
        "submission_date", *MEASURES, "id_bucket", "source", "medium", "campaign", "content", "country", "distribution_id"
    )
