"""Day-by-day execution of a state step over stored tables, with resume."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.tables import days_between, read_days, stored_days, write_day


class MissingStateError(RuntimeError):
    """The previous day's state is not stored, so the step cannot run."""


def run_days(
    spark: SparkSession,
    state_root: str,
    state_ddl: str,
    start: dt.date,
    end: dt.date,
    step: Callable[[dt.date, DataFrame], DataFrame],
    first: Callable[[dt.date], DataFrame] | None = None,
    prepare: Callable[[list[dt.date]], None] | None = None,
    rerun: bool = False,
    day_col: str = "submission_date",
) -> list[dt.date]:
    """Store the state of every day of ``[start, end]`` in order; return the days computed.

    Each day reads only the stored state of the day before, so the plan of a day never
    grows with the range and a stop loses at most the day in flight. Days already
    stored (committed) are skipped unless ``rerun``, so restarting the same call
    resumes after the last stored day; a rerun rewrites a day with the same rows.
    ``first`` computes the first day without a previous state (a seed); without it,
    the state of ``start - 1`` must already be stored. A missing previous state raises
    :class:`MissingStateError` rather than silently restarting the state.
    ``prepare`` runs once, with all days to compute, before the first of them (for example, storing
    their daily rollups in one pass over the raw rows, which would else be read again every day).
    """
    stored = stored_days(spark, state_root, day_col, committed_only=True)
    days = [day for day in days_between(start, end) if rerun or day not in stored]
    if not days:
        return []
    day_before_first = days[0] - dt.timedelta(days=1)
    if (first is None or days[0] != start) and day_before_first not in stored:
        raise MissingStateError(f"state of {day_before_first} is not stored below {state_root}")
    if prepare is not None:
        prepare(days)
    for day in days:
        if first is not None and day == start:
            state = first(day)
        else:
            prev_day = day - dt.timedelta(days=1)
            state = step(day, read_days(spark, state_root, state_ddl, day_col, prev_day, prev_day))
        write_day(state, state_root, day_col, day)
    return days


def run_chunks(
    spark: SparkSession,
    state_root: str,
    state_ddl: str,
    start: dt.date,
    end: dt.date,
    chunk_days: int,
    continue_from: Callable[[DataFrame, dt.date, dt.date], DataFrame],
    first: Callable[[dt.date, dt.date], DataFrame] | None = None,
    day_col: str = "submission_date",
) -> list[tuple[dt.date, dt.date]]:
    """Store the state of ``[start, end]`` in consecutive chunks of ``chunk_days``.

    Each chunk after the first reads only the stored state of the day before it (and,
    inside ``continue_from``, the daily rows of its own days), computes all its days in
    one pass and stores them before the next chunk starts. ``first`` computes the first
    chunk from scratch; without it the state of ``start - 1`` must be stored. Rerunning
    a chunk rewrites its days with the same rows.
    """
    from sightline.sources.tables import write_days

    chunks = []
    chunk_start = start
    while chunk_start <= end:
        chunk_end = min(chunk_start + dt.timedelta(days=chunk_days - 1), end)
        if first is not None and chunk_start == start:
            state = first(chunk_start, chunk_end)
        else:
            prev_day = chunk_start - dt.timedelta(days=1)
            if prev_day not in stored_days(spark, state_root, day_col, committed_only=True):
                raise MissingStateError(f"state of {prev_day} is not stored below {state_root}")
            prev = read_days(spark, state_root, state_ddl, day_col, prev_day, prev_day)
            state = continue_from(prev, chunk_start, chunk_end)
        write_days(state, state_root, day_col, days_between(chunk_start, chunk_end))
        chunks.append((chunk_start, chunk_end))
        chunk_start = chunk_end + dt.timedelta(days=1)
    return chunks
