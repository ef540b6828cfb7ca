"""Rolling "last seen" state: one row per entity seen in the trailing window.

The state of day D holds every entity with a daily row in (D - window, D]: that
row's payload from its newest such day, plus how recently it was seen overall and
how recently it met each criterion. The same state is produced three ways:

* :func:`backfill_last_seen` computes every day of a range in one pass,
* :func:`advance_days_since` / :func:`advance_last_seen_dates` step one day from
  the stored previous day (counters or dates respectively),
* the seed helpers start a state from a window, a single day, or nothing.

All take daily tables with at most one row per (entity, day) and non-NULL ids.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.constants import WINDOW_DAYS
from sightline.operators.dedup import dedup_latest


def backfill_last_seen(
    daily: DataFrame,
    id_col: str,
    day_col: str,
    start: dt.date,
    end: dt.date,
    criteria: Mapping[str, Column] | None = None,
    window: int = WINDOW_DAYS,
    out_day: str = "submission_date",
    carried: DataFrame | None = None,
) -> DataFrame:
    """The state of every day in ``[start, end]`` without a day-by-day loop.

    The state of D depends only on daily rows in (D - window, D]. Each daily row is
    the newest row of its entity from its own day until the day before the entity's
    next row, for at most ``window`` days; it is expanded over exactly those output
    days. For each criterion, a running maximum of the days that met it gives the
    newest qualifying day, which is kept while it lies inside the window.

    Output: the daily columns (the row's own day stays in ``day_col``), ``out_day``,
    and one date column per criterion name (NULL when none qualifies in the window).
    One shuffle on the id; the per-id window holds at most one row per day of the range.

    ``carried`` continues from a stored state instead of re-reading history: it is the
    state of ``start - 1`` in daily layout (its last-seen date in ``day_col`` and one
    date column per criterion name), and only daily rows from ``start`` on are read.
    """
    criteria = dict(criteria or {})
    low = start - dt.timedelta(days=window - 1) if carried is None else start
    rows = daily.where((F.col(day_col) >= F.lit(low)) & (F.col(day_col) <= F.lit(end)))
    crit_tmp = {name: f"_met_{i}" for i, name in enumerate(criteria)}
    rows = rows.select("*", *[F.when(cond, F.col(day_col)).alias(crit_tmp[name]) for name, cond in criteria.items()])
    if carried is not None:
        prior = carried.select(
            *[F.col(c) for c in rows.columns if c not in crit_tmp.values()],
            *[F.col(name).alias(tmp) for name, tmp in crit_tmp.items()],
        )
        rows = rows.unionByName(prior)
    by_id = Window.partitionBy(id_col).orderBy(day_col)
    running = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for tmp in crit_tmp.values():
        rows = rows.withColumn(tmp, F.max(F.col(tmp)).over(running))
    rows = rows.withColumn("_next", F.lead(day_col).over(by_id))
    span_from = F.greatest(F.col(day_col), F.lit(start))
    span_to = F.least(
        F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(end)),
        F.date_add(F.col(day_col), window - 1),
        F.lit(end),
    )
    rows = (
        rows.withColumn("_from", span_from)
        .withColumn("_to", span_to)
        .where(F.col("_from") <= F.col("_to"))
        .withColumn(out_day, F.explode(F.sequence(F.col("_from"), F.col("_to"))))
    )
    for name, tmp in crit_tmp.items():
        rows = rows.withColumn(name, F.when(F.col(tmp) > F.date_sub(F.col(out_day), window), F.col(tmp)))
    return rows.drop("_next", "_from", "_to", *crit_tmp.values())


def seed_from_window(
    daily: DataFrame, id_col: str, day_col: str, run_date: dt.date, window: int = WINDOW_DAYS
) -> DataFrame:
    """Newest daily row per entity among days in (run_date - window, run_date]."""
    low = run_date - dt.timedelta(days=window)
    rows = daily.where((F.col(day_col) > F.lit(low)) & (F.col(day_col) <= F.lit(run_date)))
    return dedup_latest(rows, [id_col], [day_col])


def _join_full(cur: DataFrame, prev: DataFrame, id_col: str) -> DataFrame:
    c = cur.select(*[F.col(x).alias("c__" + x) for x in cur.columns], F.lit(True).alias("c__present_"))
    p = prev.select(*[F.col(x).alias("p__" + x) for x in prev.columns])
    return c.join(p, F.col("c__" + id_col) == F.col("p__" + id_col), "full")


def _aligned_payload(cur: DataFrame, prev: DataFrame, exclude: Sequence[str]) -> tuple[list[str], dict]:
    """Payload names aligned by name: the previous state's order, then columns new today."""
    types = {f.name: f.dataType for f in prev.schema.fields}
    types.update({f.name: f.dataType for f in cur.schema.fields})
    names = [c for c in prev.columns if c not in exclude]
    names += [c for c in cur.columns if c not in exclude and c not in names]
    return names, types


def _choose(name: str, cur_cols: Sequence[str], prev_cols: Sequence[str], types: dict) -> Column:
    """Today's whole row when the entity is present today, else yesterday's (NULLs included)."""
    present = F.col("c__present_").isNotNull()
    cv = F.col("c__" + name) if name in cur_cols else F.lit(None).cast(types[name])
    pv = F.col("p__" + name) if name in prev_cols else F.lit(None).cast(types[name])
    return F.when(present, cv).otherwise(pv).alias(name)


def advance_days_since(
    daily_day: DataFrame,
    prev_state: DataFrame,
    id_col: str,
    run_date: dt.date,
    criteria: Mapping[str, Column] | None = None,
    window: int = WINDOW_DAYS,
    seen: str = "days_since_seen",
    out_day: str = "submission_date",
    drop: Sequence[str] = (),
) -> DataFrame:
    """One day of state with day counters: today's rows reset, carried rows age by one.

    ``daily_day`` holds the rows of ``run_date`` (without its day column), ``prev_state``
    the state of the day before. Carried rows whose ``seen`` counter reached
    ``window - 1`` expire; a carried criterion counter that reached ``window - 1``
    becomes NULL while the row stays. Columns are aligned by name, so a column that
    is new today is NULL on carried rows.
    """
    criteria = dict(criteria or {})
    counters = [seen, *criteria]
    cur = daily_day.drop(*drop).select(
        "*",
        F.lit(0).cast("long").alias(seen),
        *[F.when(cond, F.lit(0)).cast("long").alias(name) for name, cond in criteria.items()],
    )
    prev = prev_state.where(F.col(seen) < window - 1).drop(out_day)
    prev = prev.select(
        *[F.when(F.col(c) < window - 1, F.col(c)).alias(c) if c in criteria else F.col(c) for c in prev.columns]
    )
    payload, types = _aligned_payload(cur, prev, [*counters, out_day])
    joined = _join_full(cur, prev, id_col)
    return joined.select(
        F.lit(run_date).alias(out_day),
        *[_choose(c, cur.columns, prev.columns, types) for c in payload],
        *[F.coalesce(F.col("c__" + c), F.col("p__" + c) + 1).cast("long").alias(c) for c in counters],
    )


def advance_last_seen_dates(
    daily_day: DataFrame,
    prev_state: DataFrame,
    id_col: str,
    run_date: dt.date,
    criteria: Mapping[str, Column] | None = None,
    window: int = WINDOW_DAYS,
    last_seen: str = "date_last_seen",
    out_day: str = "submission_date",
    generated_time: Column | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """One day of state with dates: today's rows take ``run_date``, carried rows keep theirs.

    A carried row survives while its ``last_seen`` date is later than
    ``run_date - window``; a carried criterion date not later than that becomes NULL.
    ``drop`` names daily columns that feed criteria but are not part of the state.
    Output: ``out_day``, ``generated_time``, ``last_seen``, the criterion dates, then
    the payload aligned by name.
    """
    criteria = dict(criteria or {})
    day = F.lit(run_date)
    gen = generated_time if generated_time is not None else F.localtimestamp()
    dates = [last_seen, *criteria]
    flags = {name: f"_flag_{i}" for i, name in enumerate(criteria)}
    cur = daily_day.select(
        "*", *[F.coalesce(cond, F.lit(False)).alias(flags[name]) for name, cond in criteria.items()]
    )
    cur = cur.drop(*[c for c in (out_day, "generated_time", *drop) if c in cur.columns])
    prev = prev_state.where(F.col(last_seen) > F.date_sub(day, window))
    prev = prev.drop(*[c for c in (out_day, "generated_time") if c in prev.columns])
    payload, types = _aligned_payload(cur, prev, [*dates, *flags.values()])
    joined = _join_full(cur, prev, id_col)
    present = F.col("c__present_").isNotNull()
    crit_cols = [
        F.when(present & F.col("c__" + flags[name]), day)
        .otherwise(F.when(F.col("p__" + name) > F.date_sub(day, window), F.col("p__" + name)))
        .alias(name)
        for name in criteria
    ]
    return joined.select(
        day.alias(out_day),
        gen.alias("generated_time"),
        F.when(present, day).otherwise(F.col("p__" + last_seen)).alias(last_seen),
        *crit_cols,
        *[_choose(c, cur.columns, prev.columns, types) for c in payload],
    )


def empty_state(spark, schema: T.StructType) -> DataFrame:
    """A state with the given schema and no rows, for the first step to read."""
    return spark.createDataFrame([], schema)
