"""Jobs that store their tables: one-day steps, day-by-day runs with resume, chunked
backfills, recomputation after a correction, and the whole per-family jobs.

Every stored table is partitioned by day and written below a run folder (by default a
fresh folder below the session's shared folder). Writing a day replaces exactly that
day, so reruns and overlapping ranges leave the stored tables unchanged apart from
``generated_time``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.constants import ACCOUNT_CUTOVER_DAY, MOBILE_FIRST_REPORTED_DAY, MOBILE_SEED_DAY, WINDOW_DAYS
from sightline.functions.ids import utc_day
from sightline.jobs import accounts as account_jobs
from sightline.jobs.common import day_before, run_folder, span_of
from sightline.jobs.loads import load_account_logs, load_desktop, load_mobile, stored_logs_as_events
from sightline.jobs.runner import run_chunks, run_days
from sightline.operators.events import stored_plus_live
from sightline.plans import accounts as accounts_plan
from sightline.plans import desktop as desktop_plan
from sightline.plans import mobile as mobile_plan
from sightline.sources import schemas
from sightline.sources.tables import days_between, is_stored, read_days, read_raw, stored_days, write_day, write_days

DAY = "submission_date"


def _store_missing(spark: SparkSession, root: str, day: dt.date, compute: Callable[[dt.date], DataFrame]) -> None:
    """Compute and store ``day``, unless another job has stored and committed it below ``root``."""
    if not is_stored(spark, root, DAY, day):
        write_day(compute(day), root, DAY, day)


# ---------------------------------------------------------------- desktop


def desktop_last_seen_step(
    spark: SparkSession, data_dir: str, run_date: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Advance the desktop state by one day, reading only the stored state of the day before and the
    daily rows of ``run_date``. If ``out_dir`` lacks that state, it is first computed and stored."""
    daily = read_raw(spark, data_dir, "desktop_clients_daily")
    if run_date is None:
        _, run_date = span_of(daily, desktop_plan.DAY, None, None)
    root = run_folder(spark, "desktop_last_seen_step", out_dir) + "/desktop_last_seen"
    _store_missing(spark, root, day_before(run_date), lambda d: desktop_plan.last_seen_backfill(daily, d, d))
    run_days(
        spark, root, schemas.DESKTOP_LAST_SEEN, run_date, run_date,
        step=lambda d, prev: desktop_plan.last_seen_step(daily, prev, d), rerun=True,
    )
    return read_days(spark, root, schemas.DESKTOP_LAST_SEEN, DAY, run_date, run_date)


def desktop_last_seen_incremental(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    out_dir: str | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Desktop state day by day: the first day seeded from its trailing window, each later
    day stepped from the stored day before. Resumes after the last stored day."""
    daily = read_raw(spark, data_dir, "desktop_clients_daily")
    start, end = span_of(daily, desktop_plan.DAY, start, end)
    root = run_folder(spark, "desktop_last_seen_incremental", out_dir) + "/desktop_last_seen"
    run_days(
        spark, root, schemas.DESKTOP_LAST_SEEN, start, end,
        step=lambda d, prev: desktop_plan.last_seen_step(daily, prev, d),
        first=lambda d: desktop_plan.last_seen_backfill(daily, d, d),
        rerun=rerun,
    )
    return read_days(spark, root, schemas.DESKTOP_LAST_SEEN, DAY, start, end)


def desktop_last_seen_chunked_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    chunk_days: int = 7,
    out_dir: str | None = None,
) -> DataFrame:
    """Desktop state in consecutive chunks, each continued from the stored state before it."""
    daily = read_raw(spark, data_dir, "desktop_clients_daily")
    start, end = span_of(daily, desktop_plan.DAY, start, end)
    root = run_folder(spark, "desktop_last_seen_chunked_backfill", out_dir) + "/desktop_last_seen"
    run_chunks(
        spark, root, schemas.DESKTOP_LAST_SEEN, start, end, chunk_days,
        continue_from=lambda prev, a, b: desktop_plan.last_seen_continue(daily, prev, a, b),
        first=lambda a, b: desktop_plan.last_seen_backfill(daily, a, b),
    )
    return read_days(spark, root, schemas.DESKTOP_LAST_SEEN, DAY, start, end)


def store_desktop_state(daily: DataFrame, root: str, start: dt.date, end: dt.date) -> None:
    """Compute and store the desktop state of ``[start, end]`` in one pass."""
    write_days(desktop_plan.last_seen_backfill(daily, start, end), root, DAY, days_between(start, end))


def recompute_after_correction(
    spark: SparkSession, corrected_daily: DataFrame, state_root: str, corrected_day: dt.date, window: int = WINDOW_DAYS
) -> list[dt.date]:
    """Rewrite only the stored state days a corrected input day can affect.

    The state of D depends on daily rows in (D - window, D], so a change on day c
    affects c .. c + window - 1. Those days are recomputed from the stored state of
    c - 1 and the corrected daily rows; every other stored day is left untouched.
    """
    stored = stored_days(spark, state_root, DAY)
    last = min(corrected_day + dt.timedelta(days=window - 1), max(stored))
    prev_day = day_before(corrected_day)
    prev = read_days(spark, state_root, schemas.DESKTOP_LAST_SEEN, DAY, prev_day, prev_day)
    state = desktop_plan.last_seen_continue(corrected_daily, prev, corrected_day, last)
    days = days_between(corrected_day, last)
    write_days(state, state_root, DAY, days)
    return days


def desktop_daily_to_totals(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Whole desktop job: load with quarantine, then store state, metric cells and totals."""
    folder = run_folder(spark, "desktop_daily_to_totals", out_dir)
    daily = load_desktop(spark, data_dir, folder)
    start, end = span_of(daily, desktop_plan.DAY, start, end)
    days = days_between(start, end)
    state_root, cells_root, totals_root = (f"{folder}/{t}" for t in ("desktop_last_seen", "desktop_mau_by_dimensions", "desktop_mau_total"))
    store_desktop_state(daily, state_root, start, end)
    state = read_days(spark, state_root, schemas.DESKTOP_LAST_SEEN, DAY, start, end)
    write_days(desktop_plan.mau_by_dimensions(state), cells_root, DAY, days)
    cells = read_days(spark, cells_root, schemas.DESKTOP_MAU_BY_DIMENSIONS, DAY, start, end)
    write_days(desktop_plan.mau_total(cells), totals_root, DAY, days)
    return read_days(spark, totals_root, schemas.DESKTOP_MAU_TOTAL, DAY, start, end)


# ---------------------------------------------------------------- mobile


def _mobile_range(pings: DataFrame, start, end) -> tuple[dt.date, dt.date]:
    return span_of(pings, "submission_date_s3", start, end)


def mobile_last_seen_step(
    spark: SparkSession, data_dir: str, run_date: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Advance the mobile state by one day from two stored partitions: the daily rollup of
    ``run_date`` and the state of the day before. What ``out_dir`` lacks of them is first computed and stored."""
    pings = read_raw(spark, data_dir, "mobile_core_pings")
    if run_date is None:
        _, run_date = _mobile_range(pings, None, None)
    folder = run_folder(spark, "mobile_last_seen_step", out_dir)
    daily_root, root = f"{folder}/mobile_clients_daily", f"{folder}/mobile_last_seen"

    def state_before(d):
        return mobile_plan.last_seen_backfill(mobile_plan.clients_daily(pings, d - account_jobs.LOOK_BACK, d), d, d)

    _store_missing(spark, root, day_before(run_date), state_before)
    _store_missing(spark, daily_root, run_date, lambda d: mobile_plan.clients_daily(pings, d, d))

    def step(d, prev):
        today = read_days(spark, daily_root, schemas.MOBILE_CLIENTS_DAILY, DAY, d, d)
        return mobile_plan.last_seen_step(today, prev, d)

    run_days(spark, root, schemas.MOBILE_LAST_SEEN, run_date, run_date, step=step, rerun=True)
    return read_days(spark, root, schemas.MOBILE_LAST_SEEN, DAY, run_date, run_date)


def mobile_last_seen_incremental(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    seed_day: dt.date = MOBILE_SEED_DAY,
    out_dir: str | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Mobile state day by day from the seed day. The rollups of all days to compute are stored first,
    in one pass over the pings. Resumes after the last stored day."""
    pings = read_raw(spark, data_dir, "mobile_core_pings")
    start, end = _mobile_range(pings, start or seed_day, end)
    folder = run_folder(spark, "mobile_last_seen_incremental", out_dir)
    daily_root, root = f"{folder}/mobile_clients_daily", f"{folder}/mobile_last_seen"

    def store_daily(days):
        write_days(mobile_plan.clients_daily(pings, days[0], days[-1]), daily_root, DAY, days)

    def today(d):
        return read_days(spark, daily_root, schemas.MOBILE_CLIENTS_DAILY, DAY, d, d)

    run_days(
        spark, root, schemas.MOBILE_LAST_SEEN, start, end,
        step=lambda d, prev: mobile_plan.last_seen_step(today(d), prev, d),
        first=(lambda d: mobile_plan.last_seen_seed(today(d), d)) if start == seed_day else None,
        prepare=store_daily,
        rerun=rerun,
    )
    return read_days(spark, root, schemas.MOBILE_LAST_SEEN, DAY, start, end)


def mobile_last_seen_chunked_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    chunk_days: int = 7,
    seed_day: dt.date = MOBILE_SEED_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Mobile state in consecutive chunks of ``chunk_days``: the first chunk starts from the
    seed, each later one from the stored state of the day before it and only its own
    daily rows. Each chunk is stored before the next starts; a range that does not
    start on the seed day needs the state of the day before it to be stored."""
    pings = read_raw(spark, data_dir, "mobile_core_pings")
    start, end = _mobile_range(pings, start or seed_day, end)
    root = run_folder(spark, "mobile_last_seen_chunked_backfill", out_dir) + "/mobile_last_seen"

    def continue_from(prev: DataFrame, a: dt.date, b: dt.date) -> DataFrame:
        return mobile_plan.last_seen_continue(mobile_plan.clients_daily(pings, a, b), prev, a, b)

    def from_seed(a: dt.date, b: dt.date) -> DataFrame:
        seed = mobile_plan.last_seen_seed(mobile_plan.clients_daily(pings, a, a), a)
        if b == a:
            return seed
        return seed.unionByName(continue_from(seed, a + dt.timedelta(days=1), b))

    run_chunks(
        spark, root, schemas.MOBILE_LAST_SEEN, start, end, chunk_days,
        continue_from=continue_from,
        first=from_seed if start == seed_day else None,
    )
    return read_days(spark, root, schemas.MOBILE_LAST_SEEN, DAY, start, end)


def mobile_pings_to_product_totals(
    spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Whole mobile job: load pings, store the daily rollup, the state and the metric cells,
    and return the product totals."""
    folder = run_folder(spark, "mobile_pings_to_product_totals", out_dir)
    pings = load_mobile(spark, data_dir, folder)
    start, end = _mobile_range(pings, start, end)
    days = days_between(start, end)
    daily_root, state_root, cells_root = (f"{folder}/{t}" for t in ("mobile_clients_daily", "mobile_last_seen", "mobile_mau_raw"))
    first_ping, _ = span_of(pings, "submission_date_s3", None, None)
    low = min(start, max(first_ping, start - dt.timedelta(days=WINDOW_DAYS - 1)))
    write_days(mobile_plan.clients_daily(pings, low, end), daily_root, DAY, days_between(low, end))
    daily = read_days(spark, daily_root, schemas.MOBILE_CLIENTS_DAILY, DAY)
    write_days(mobile_plan.last_seen_backfill(daily, start, end), state_root, DAY, days)
    state = read_days(spark, state_root, schemas.MOBILE_LAST_SEEN, DAY, start, end)
    reported = [d for d in days if d >= MOBILE_FIRST_REPORTED_DAY]
    write_days(mobile_plan.mau_raw(state), cells_root, DAY, reported)
    cells = read_days(spark, cells_root, schemas.MOBILE_MAU_RAW, DAY, start, end)
    return mobile_plan.mau_by_product(mobile_plan.mau_by_dimensions(cells))


def stored_plus_live_totals(
    spark: SparkSession, data_dir: str, newest_day: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Product totals of stored days plus the newest day computed at read time.

    Days before ``newest_day`` come from the metric cells stored below ``out_dir``; the newest day is
    stepped from the stored state of the day before and the raw pings of that day, and
    is not stored. Stored rows of the newest day, if any, are ignored. Only if a day's cells or that
    state are missing, the days before are first computed and stored.
    """
    pings = read_raw(spark, data_dir, "mobile_core_pings")
    lo, hi = _mobile_range(pings, None, newest_day)
    newest_day = hi
    folder = run_folder(spark, "stored_plus_live_totals", out_dir)
    prev_day = day_before(newest_day)
    cells = stored_days(spark, f"{folder}/mobile_mau_raw", DAY, committed_only=True)
    reported = set(days_between(max(lo, MOBILE_FIRST_REPORTED_DAY), prev_day))
    if not reported <= cells or not is_stored(spark, f"{folder}/mobile_last_seen", DAY, prev_day):
        mobile_pings_to_product_totals(spark, data_dir, lo, prev_day, out_dir=folder)
    prev = read_days(spark, f"{folder}/mobile_last_seen", schemas.MOBILE_LAST_SEEN, DAY, prev_day, prev_day)
    live_state = mobile_plan.last_seen_step(mobile_plan.clients_daily(pings, newest_day, newest_day), prev, newest_day)
    live = mobile_plan.mau_by_product(mobile_plan.mau_by_dimensions(mobile_plan.mau_raw(live_state)))
    stored = mobile_plan.mau_by_product(
        mobile_plan.mau_by_dimensions(read_days(spark, f"{folder}/mobile_mau_raw", schemas.MOBILE_MAU_RAW, DAY, None, prev_day))
    )
    return stored_plus_live(stored, live, DAY, newest_day)


# ---------------------------------------------------------------- accounts


def _store_empty_seed(spark: SparkSession, root: str, day: dt.date) -> None:
    write_day(spark.createDataFrame([], schemas.ACCOUNT_LAST_SEEN), root, DAY, day)


def account_last_seen_seed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the empty account state of the day before the first logged day; return it,
    read back with its schema."""
    events = account_jobs.account_all_events(spark, data_dir)
    first, _ = span_of(events.select(utc_day("submission_timestamp").alias("d")), "d", None, None)
    seed_day = day_before(first)
    root = run_folder(spark, "account_last_seen_seed", out_dir) + "/account_last_seen"
    _store_empty_seed(spark, root, seed_day)
    return read_days(spark, root, schemas.ACCOUNT_LAST_SEEN, DAY, seed_day, seed_day)


def _first_active_day(events: DataFrame) -> dt.date:
    """The first day of account activity, from the events' timestamps alone."""
    active = accounts_plan.active_events(events).select(utc_day("submission_timestamp").alias(DAY))
    return span_of(active, DAY, None, None)[0]


def _seed_before(spark: SparkSession, root: str, start: dt.date, first_day: dt.date) -> None:
    """Store the empty state of ``start - 1`` if no account was active before ``start``.

    A later start has a state that only earlier days can give; the run then fails on the
    missing state instead of restarting from nothing.
    """
    seed_day = day_before(start)
    if start <= first_day and seed_day not in stored_days(spark, root, DAY, committed_only=True):
        _store_empty_seed(spark, root, seed_day)


def _account_step_job(
    spark: SparkSession,
    users_daily: Callable[[dt.date, dt.date], DataFrame],
    run_date: dt.date,
    family: str,
    out_dir: str | None,
) -> DataFrame:
    folder = run_folder(spark, f"{family}_last_seen_step", out_dir)
    daily_root, root = f"{folder}/{family}_users_daily", f"{folder}/{family}_last_seen"

    def state_before(d):
        return accounts_plan.last_seen_backfill(users_daily(d - account_jobs.LOOK_BACK, d), d, d)

    _store_missing(spark, root, day_before(run_date), state_before)
    _store_missing(spark, daily_root, run_date, lambda d: users_daily(d, d))

    def step(d, prev):
        today = read_days(spark, daily_root, schemas.ACCOUNT_USERS_DAILY, DAY, d, d)
        return accounts_plan.last_seen_step(today, prev, d)

    run_days(spark, root, schemas.ACCOUNT_LAST_SEEN, run_date, run_date, step=step, rerun=True)
    return read_days(spark, root, schemas.ACCOUNT_LAST_SEEN, DAY, run_date, run_date)


def account_last_seen_step(
    spark: SparkSession, data_dir: str, run_date: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """One-day step of the live account state, from the stored rollup of ``run_date`` and the stored state of the
    day before. What ``out_dir`` lacks of them is first computed and stored."""
    if run_date is None:
        _, run_date = account_jobs.live_span(spark, data_dir)
    return _account_step_job(spark, partial(account_jobs.account_users_daily, spark, data_dir), run_date, "account", out_dir)


def export_last_seen_step(
    spark: SparkSession, data_dir: str, run_date: dt.date = day_before(ACCOUNT_CUTOVER_DAY), out_dir: str | None = None
) -> DataFrame:
    """The same step of the export state; by default to the last export day used before the cutover."""
    return _account_step_job(spark, partial(account_jobs.export_users_daily, spark, data_dir), run_date, "export", out_dir)


def account_last_seen_incremental(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    out_dir: str | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Live account state day by day from the empty seed of ``start - 1``. The rollups of all days to
    compute are stored first, in one pass over the logs. Resumes after the last stored day; a missing previous state fails the run."""
    events = account_jobs.account_all_events(spark, data_dir)
    if start is None or end is None:
        start, end = account_jobs.live_span(spark, data_dir, start, end)
    folder = run_folder(spark, "account_last_seen_incremental", out_dir)
    daily_root, root = f"{folder}/account_users_daily", f"{folder}/account_last_seen"
    _seed_before(spark, root, start, _first_active_day(events))

    def store_daily(days):
        write_days(accounts_plan.live_users_daily(events, days[0], days[-1]), daily_root, DAY, days)

    def step(d, prev):
        today = read_days(spark, daily_root, schemas.ACCOUNT_USERS_DAILY, DAY, d, d)
        return accounts_plan.last_seen_step(today, prev, d)

    run_days(spark, root, schemas.ACCOUNT_LAST_SEEN, start, end, step=step, prepare=store_daily, rerun=rerun)
    return read_days(spark, root, schemas.ACCOUNT_LAST_SEEN, DAY, start, end)


def account_last_seen_chunked_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    chunk_days: int = 7,
    out_dir: str | None = None,
) -> DataFrame:
    """Live account state in consecutive chunks from the stored empty seed of ``start - 1``,
    each chunk continued from the stored state before it."""
    daily = account_jobs.account_users_daily(spark, data_dir)
    start, end = account_jobs.live_span(spark, data_dir, start, end)
    root = run_folder(spark, "account_last_seen_chunked_backfill", out_dir) + "/account_last_seen"
    _seed_before(spark, root, start, _first_active_day(account_jobs.account_all_events(spark, data_dir)))
    run_chunks(
        spark, root, schemas.ACCOUNT_LAST_SEEN, start, end, chunk_days,
        continue_from=lambda prev, a, b: accounts_plan.last_seen_continue(daily, prev, a, b),
    )
    return read_days(spark, root, schemas.ACCOUNT_LAST_SEEN, DAY, start, end)


def account_logs_to_totals(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    cutover: dt.date = ACCOUNT_CUTOVER_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Whole account job: load the logs, store live rollup and state, store the export
    rollup and state once, store the spliced metric cells, return daily totals."""
    folder = run_folder(spark, "account_logs_to_totals", out_dir)
    events = stored_logs_as_events(load_account_logs(spark, data_dir, folder))
    active = accounts_plan.active_events(events).select(utc_day("submission_timestamp").alias(DAY))
    first_day, last_day = span_of(active, DAY, None, None)
    start, end = start or first_day, end or last_day
    live_days = days_between(start, end)
    low = min(start, max(first_day, start - dt.timedelta(days=WINDOW_DAYS - 1)))  # the state looks back so far
    write_days(accounts_plan.live_users_daily(events, low, end), f"{folder}/account_users_daily", DAY, days_between(low, end))
    daily = read_days(spark, f"{folder}/account_users_daily", schemas.ACCOUNT_USERS_DAILY, DAY)
    write_days(accounts_plan.last_seen_backfill(daily, start, end), f"{folder}/account_last_seen", DAY, live_days)

    export_daily_root, export_state_root = f"{folder}/export_users_daily", f"{folder}/export_last_seen"
    if not stored_days(spark, export_state_root, DAY, committed_only=True):
        export_daily = account_jobs.export_users_daily(spark, data_dir)
        e_lo, e_hi = account_jobs.export_span(spark, data_dir)
        write_days(export_daily, export_daily_root, DAY, days_between(e_lo, e_hi))
        stored_export = read_days(spark, export_daily_root, schemas.ACCOUNT_USERS_DAILY, DAY)
        write_days(accounts_plan.last_seen_backfill(stored_export, e_lo, e_hi), export_state_root, DAY, days_between(e_lo, e_hi))

    history = read_days(spark, export_state_root, schemas.ACCOUNT_LAST_SEEN, DAY)
    live = read_days(spark, f"{folder}/account_last_seen", schemas.ACCOUNT_LAST_SEEN, DAY, start, end)
    cells = accounts_plan.mau_raw(accounts_plan.spliced_state(history, live, cutover))
    days = stored_days(spark, export_state_root, DAY) | set(live_days)
    done = stored_days(spark, f"{folder}/account_mau_raw", DAY, committed_only=True)
    days = {d for d in days if (d >= cutover and d in live_days) or (d < cutover and d not in done)}
    write_days(cells, f"{folder}/account_mau_raw", DAY, days)
    stored_cells = read_days(spark, f"{folder}/account_mau_raw", schemas.ACCOUNT_MAU_RAW, DAY)
    return accounts_plan.mau_total(accounts_plan.mau_by_dimensions(stored_cells))
