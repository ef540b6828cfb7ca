"""Account family: three logs and a historical export -> users daily -> last-seen state
-> spliced metric cells -> daily totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.constants import (
    ACCOUNT_CUTOVER_DAY,
    ACCOUNT_FIRST_REPORTED_DAY,
    ID_BUCKETS,
    PASSIVE_EVENT_TYPES,
    TIER1_CODES,
    TIER1_COUNTRY_NAMES,
)
from sightline.functions.ids import id_bucket, utc_day
from sightline.operators.counts import active_user_counts, age_measures, segment_totals, trailing_window_counts
from sightline.operators.events import conform_events, recode, splice_at_cutover
from sightline.operators.last_seen import advance_last_seen_dates, backfill_last_seen
from sightline.operators.rollup import any_match

STATE_COLUMNS = [
    "submission_date",
    "generated_time",
    "date_last_seen",
    "date_last_seen_in_tier1_country",
    "user_id",
    "country",
]


def _tier1_criterion() -> dict[str, Column]:
    """The tier-1 date follows the daily flag."""
    return {"date_last_seen_in_tier1_country": F.col("seen_in_tier1_country")}


def _gen(generated_time: Column | None) -> Column:
    return generated_time if generated_time is not None else F.localtimestamp()


def _fields(log: DataFrame, with_country: bool = True) -> dict[str, Column]:
    f = "jsonPayload.fields."
    return {
        "submission_timestamp": F.col("timestamp"),
        "user_id": F.col(f + "user_id"),
        "country": F.col(f + "country") if with_country else F.lit(None).cast("string"),
        "event_type": F.col(f + "event_type"),
    }


def all_events(auth: DataFrame, bounce: DataFrame, content: DataFrame, with_log: bool = False) -> DataFrame:
    """The three logs as ``(submission_timestamp, user_id, country, event_type)``, stacked.

    Bounce entries carry no country. Nothing is deduplicated. ``with_log`` adds the
    source log's name as a first column.
    """
    sources = []
    for name, df, has_country in (("auth", auth, True), ("bounce", bounce, False), ("content", content, True)):
        mapping = ({"log": F.lit(name)} if with_log else {}) | _fields(df, has_country)
        sources.append((df, mapping))
    return conform_events(sources)


def active_events(events: DataFrame, passive: tuple = PASSIVE_EVENT_TYPES) -> DataFrame:
    """Events that count as activity: a user id and an event type outside the passive list
    (compared exactly, so variants in case or spacing are active)."""
    return events.where(
        F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & ~F.col("event_type").isin(list(passive))
    )


def arrivals(auth: DataFrame, bounce: DataFrame, content: DataFrame) -> DataFrame:
    """Per account (``id``) and UTC ``day`` with an active event, the day ``known`` on which the first
    log entry of one arrived. A repeated delivery is known from its earliest one on."""
    entries = conform_events([
        (log, {
            "user_id": F.col("jsonPayload.fields.user_id"), "event_type": F.col("jsonPayload.fields.event_type"),
            "day": utc_day("timestamp"), "known": utc_day("receiveTimestamp"),
        })
        for log in (auth, bounce, content)
    ])
    return active_events(entries).groupBy(F.col("user_id").alias("id"), "day").agg(F.min("known").alias("known"))


def users_daily(
    events: DataFrame,
    day: Column,
    order: Column,
    start: dt.date | None = None,
    end: dt.date | None = None,
    passive: tuple = PASSIVE_EVENT_TYPES,
    tier1_names: tuple = tuple(TIER1_COUNTRY_NAMES),
    generated_time: Column | None = None,
) -> DataFrame:
    """One row per (day, user) of active events: the modal country (ties to the value
    seen first) and whether any event came from a tier-1 country (never NULL).

    Events are first counted per (day, user, country) with a partial aggregate, so one
    very active account costs a few rows per map task; the second aggregate picks the
    winner per user-day from those counts.
    """
    e = active_events(events, passive).select(
        day.alias("submission_date"), "user_id", "country", order.alias("_ord")
    )
    if start is not None:
        e = e.where(F.col("submission_date") >= F.lit(start))
    if end is not None:
        e = e.where(F.col("submission_date") <= F.lit(end))
    per_country = e.groupBy(F.col("submission_date").alias("day"), "user_id", "country").agg(
        F.count(F.lit(1)).alias("n"), F.min("_ord").alias("first_ord")
    )
    # Shuffle the (small) per-country counts on the account only: the per-day fold and a
    # later per-account state window then need no further shuffle.
    return fold_country_counts(per_country.repartition("user_id"), tier1_names, generated_time)


def fold_country_counts(
    counts: DataFrame, tier1_names: tuple = tuple(TIER1_COUNTRY_NAMES), generated_time: Column | None = None
) -> DataFrame:
    """Users daily from event counts per (day, user_id, country) with the first event's
    order (``n``, ``first_ord``): the modal non-NULL country (ties to the earliest first
    event, then the smaller name) and the never-NULL tier-1 flag."""
    rank = F.when(
        F.col("country").isNotNull(),
        F.struct((-F.col("n")).alias("n"), F.col("first_ord").alias("t"), F.col("country").alias("v")),
    )
    daily = counts.groupBy(F.col("day").alias("submission_date"), "user_id").agg(
        F.min_by("country", rank).alias("country"),
        any_match(F.col("country").isin(list(tier1_names))).alias("seen_in_tier1_country"),
    )
    return daily.select(
        "submission_date", _gen(generated_time).alias("generated_time"), "user_id", "country", "seen_in_tier1_country"
    )


def live_users_daily(events: DataFrame, start=None, end=None, generated_time=None) -> DataFrame:
    """Users daily of the live logs: the UTC day of the event timestamp, ordered by it.

    A day range is also applied to the raw timestamp, which Parquet can prune on.
    """
    ts = F.col("submission_timestamp")
    if start is not None:
        events = events.where(ts >= F.lit(dt.datetime.combine(start, dt.time(), dt.timezone.utc)))
    if end is not None:
        events = events.where(ts < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
    return users_daily(events, utc_day(ts), F.unix_micros(ts), start, end, generated_time=generated_time)


def export_users_daily(export: DataFrame, start=None, end=None, generated_time=None) -> DataFrame:
    """Users daily of the historical export: the day is ``event_date``, order ``event_time``."""
    return users_daily(
        export, F.col("event_date"), F.unix_micros(F.col("event_time")), start, end, generated_time=generated_time
    )


def tier1_flags(events: DataFrame, tier1_names: tuple = tuple(TIER1_COUNTRY_NAMES)) -> DataFrame:
    """Per (UTC day, user) of active events: tier-1 event count and the never-NULL flag."""
    e = active_events(events)
    tier1 = F.coalesce(F.col("country").isin(list(tier1_names)), F.lit(False))
    out = e.groupBy(utc_day("submission_timestamp").alias("submission_date"), "user_id").agg(
        F.count_if(tier1).cast("long").alias("tier1_events")
    )
    return out.withColumn("seen_in_tier1_country", F.col("tier1_events") > 0)


def last_seen_backfill(daily: DataFrame, start: dt.date, end: dt.date, generated_time=None) -> DataFrame:
    """State of every day in ``[start, end]``: users active in the trailing 28 days, their
    newest active day and country, and their newest tier-1 day."""
    rows = daily.drop("generated_time").withColumnRenamed("submission_date", "date_last_seen")
    state = backfill_last_seen(rows, "user_id", "date_last_seen", start, end, criteria=_tier1_criterion())
    return state.withColumn("generated_time", _gen(generated_time)).select(*STATE_COLUMNS)


def last_seen_continue(
    daily: DataFrame, prev_state: DataFrame, start: dt.date, end: dt.date, generated_time=None
) -> DataFrame:
    """State of ``[start, end]`` continued from the stored state of ``start - 1``; only
    daily rows from ``start`` on are read."""
    rows = daily.drop("generated_time").withColumnRenamed("submission_date", "date_last_seen")
    carried = prev_state.drop("submission_date", "generated_time").withColumn(
        "seen_in_tier1_country", F.lit(None).cast("boolean")
    )
    state = backfill_last_seen(
        rows, "user_id", "date_last_seen", start, end, criteria=_tier1_criterion(), carried=carried
    )
    return state.withColumn("generated_time", _gen(generated_time)).select(*STATE_COLUMNS)


def last_seen_step(daily: DataFrame, prev_state: DataFrame, run_date: dt.date, generated_time=None) -> DataFrame:
    """State of ``run_date`` from that day's users daily and the state of the day before.
    The daily tier-1 flag feeds the tier-1 date and is not kept."""
    today = daily.where(F.col("submission_date") == F.lit(run_date))
    return advance_last_seen_dates(
        today,
        prev_state,
        "user_id",
        run_date,
        criteria=_tier1_criterion(),
        generated_time=generated_time,
        drop=["seen_in_tier1_country"],
    ).select(*STATE_COLUMNS)


def spliced_state(history: DataFrame, live: DataFrame, cutover: dt.date = ACCOUNT_CUTOVER_DAY) -> DataFrame:
    """History state before the cutover, live state from it on."""
    return splice_at_cutover(history, live, "submission_date", cutover)


def mau_raw(
    state: DataFrame, first_day: dt.date = ACCOUNT_FIRST_REPORTED_DAY, buckets: int = ID_BUCKETS, generated_time=None
) -> DataFrame:
    """Exact mau / wau / dau and tier-1-inclusive mau by day, id bucket and country."""
    s = state.where(F.col("submission_date") >= F.lit(first_day))
    measures = age_measures("submission_date", {"": "date_last_seen"})
    measures["mau_tier1_inclusive"] = F.datediff("submission_date", "date_last_seen_in_tier1_country") < 28
    cells = active_user_counts(
        s, ["submission_date", id_bucket("user_id", buckets).alias("id_bucket"), "country"], measures
    )
    return cells.select(
        "submission_date",
        _gen(generated_time).alias("generated_time"),
        "mau",
        "wau",
        "dau",
        "mau_tier1_inclusive",
        "id_bucket",
        "country",
    )


def mau_by_dimensions(cells: DataFrame, names: dict = TIER1_COUNTRY_NAMES) -> DataFrame:
    """Cells with tier-1 country names recoded to codes and all else as Other; not regrouped."""
    return cells.select(
        "submission_date",
        "mau",
        "wau",
        "dau",
        "mau_tier1_inclusive",
        "id_bucket",
        recode("country", names, "Other").alias("country"),
    )


def mau_total(cells: DataFrame, tier1: tuple = TIER1_CODES) -> DataFrame:
    """Daily actives with subtotals over cells whose (recoded) country is tier 1."""
    return segment_totals(
        cells, ["submission_date"], ["mau", "wau", "dau"], {"tier1": F.col("country").isin(list(tier1))}
    ).select("submission_date", "mau", "wau", "dau", "tier1_mau", "tier1_wau", "tier1_dau")


def _cells_from_daily(daily: DataFrame, start: dt.date, end: dt.date, buckets: int) -> DataFrame:
    rows = daily.drop("generated_time").withColumnRenamed("submission_date", "_day")
    return trailing_window_counts(
        rows,
        "user_id",
        "_day",
        start,
        end,
        groups={"id_bucket": id_bucket("user_id", buckets), "country": F.col("country")},
        criteria={"tier1_": F.col("seen_in_tier1_country")},
        criteria_windows={"mau": 28},
    )


def mau_raw_from_daily(
    history_daily: DataFrame,
    history_span: tuple[dt.date, dt.date],
    live_daily: DataFrame,
    live_span: tuple[dt.date, dt.date],
    cutover: dt.date = ACCOUNT_CUTOVER_DAY,
    first_day: dt.date = ACCOUNT_FIRST_REPORTED_DAY,
    buckets: int = ID_BUCKETS,
    generated_time=None,
) -> DataFrame:
    """The cells of :func:`mau_raw` over the spliced state, computed from the two daily
    rollups without building either state: history days before the cutover, live days
    from it on."""
    parts = []
    h_start, h_end = max(history_span[0], first_day), min(history_span[1], cutover - dt.timedelta(days=1))
    if h_start <= h_end:
        parts.append(_cells_from_daily(history_daily, h_start, h_end, buckets))
    l_start, l_end = max(live_span[0], cutover, first_day), live_span[1]
    if l_start <= l_end:
        parts.append(_cells_from_daily(live_daily, l_start, l_end, buckets))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    return cells.select(
        "submission_date",
        _gen(generated_time).alias("generated_time"),
        "mau",
        "wau",
        "dau",
        F.col("tier1_mau").alias("mau_tier1_inclusive"),
        "id_bucket",
        "country",
    )
