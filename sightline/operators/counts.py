"""Active-user counts: exact from a last-seen state, approximate from sketches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.constants import ACTIVITY_WINDOWS


def active_user_counts(state: DataFrame, group_cols: Sequence[Column | str], measures: Mapping[str, Column]) -> DataFrame:
    """Exact counts of state rows meeting each measure's condition, per group.

    The state holds one row per entity and day, so a row count is a distinct count.
    NULL group values form their own group; a NULL condition counts as false.
    Aggregated partially before the shuffle, so the output grows with the number of
    cells, not of entities.
    """
    return state.groupBy(*group_cols).agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(name) for name, cond in measures.items()]
    )


def age_measures(
    day_col: str, since: Mapping[str, str], windows: Mapping[str, int] = ACTIVITY_WINDOWS, as_dates: bool = True
) -> dict[str, Column]:
    """Conditions ``age < window`` for each (prefix, recency column) and window.

    ``since`` maps an output prefix ("" for the plain measures) to a recency column:
    a date when ``as_dates`` is true (age = day - date), else a day counter.
    """
    out = {}
    for prefix, col in since.items():
        age = F.datediff(F.col(day_col), F.col(col)) if as_dates else F.col(col)
        for name, n in windows.items():
            out[f"{prefix}{name}"] = age < n
    return out


def segment_totals(
    metrics: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    segments: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sums of metric cells at a coarser grain, with conditional subtotals per segment.

    Each segment ``prefix -> condition`` adds ``{prefix}_{measure}`` summed over the
    cells meeting the condition (0 when none does).
    """
    segments = dict(segments or {})
    aggs = [F.sum(F.col(m)).cast("long").alias(m) for m in measures]
    for prefix, cond in segments.items():
        aggs += [
            F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col(m)).otherwise(F.lit(0))).cast("long").alias(f"{prefix}_{m}")
            for m in measures
        ]
    return metrics.groupBy(*keys).agg(*aggs)


def windowed_distinct_estimates(
    rows: DataFrame,
    id_col: str,
    day_col: str,
    start: dt.date,
    end: dt.date,
    group_cols: Sequence[str] = (),
    windows: Mapping[str, int] = ACTIVITY_WINDOWS,
    span_col: str | None = None,
    lg_k: int = 14,
    out_day: str = "submission_date",
    variants: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Approximate distinct ids per output day and group over trailing windows.

    One HLL sketch is built per (day, span, group) with a partial aggregate, so the
    shuffle carries sketches, not ids. Each sketch is then shifted onto the output days
    it covers and unioned per window. ``span_col`` (0 .. max window - 1) limits how many
    days after its own a row counts, which expresses "the entity's newest row decides
    its group"; by default a row counts for the whole window. lg_k=14 gives a relative
    standard error near 0.8%. ``variants`` (prefix -> condition on the row) adds
    ``{prefix}{window}`` estimates over the rows meeting the condition, from sketches
    built in the same pass.
    """
    variants = {"": None, **dict(variants or {})}
    longest = max(windows.values())
    low = start - dt.timedelta(days=longest - 1)
    r = rows.where((F.col(day_col) >= F.lit(low)) & (F.col(day_col) <= F.lit(end)))
    span = F.lit(longest - 1) if span_col is None else F.least(F.col(span_col), F.lit(longest - 1))
    sketch_cols = {prefix: f"_sk{i}" for i, prefix in enumerate(variants)}
    sketches = r.groupBy(F.col(day_col).alias("_day"), span.alias("_span"), *group_cols).agg(
        *[
            F.hll_sketch_agg(F.col(id_col) if cond is None else F.when(cond, F.col(id_col)), lg_k).alias(sketch_cols[p])
            for p, cond in variants.items()
        ]
    )
    shifted = (
        sketches.withColumn("_off", F.explode(F.sequence(F.lit(0), F.col("_span"))))
        .withColumn(out_day, F.date_add(F.col("_day"), F.col("_off")))
        .where((F.col(out_day) >= F.lit(start)) & (F.col(out_day) <= F.lit(end)))
    )
    estimates = [
        F.coalesce(
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_off") < n, F.col(col)), True)), F.lit(0)
        ).cast("long").alias(f"{prefix}{name}")
        for prefix, col in sketch_cols.items()
        for name, n in windows.items()
    ]
    return shifted.groupBy(out_day, *group_cols).agg(*estimates)


def trailing_window_counts(
    daily: DataFrame,
    id_col: str,
    day_col: str,
    start: dt.date,
    end: dt.date,
    groups: Mapping[str, Column],
    criteria: Mapping[str, Column] | None = None,
    windows: Mapping[str, int] = ACTIVITY_WINDOWS,
    criteria_windows: Mapping[str, int] | None = None,
    window: int = 28,
    keep: Column | None = None,
    out_day: str = "submission_date",
) -> DataFrame:
    """Exact active counts per output day and group, without materialising the state.

    Equal to counting the last-seen state of every day of ``[start, end]`` grouped by
    the newest row's ``groups`` (name -> expression on the daily row): ``{name}``
    counts entities seen within ``windows[name]`` days, and ``{prefix}{name}`` those
    whose newest day meeting criterion ``prefix`` is within ``criteria_windows[name]``
    days. ``keep`` is a condition on the newest row; an entity whose newest row fails
    it is not counted that day.

    Each daily row is the entity's newest row for a span of days. Rows are first
    reduced to counts per (day, span, criterion days, group) with a partial aggregate,
    and only those counts are expanded over their span, so the expansion grows with
    the number of cells rather than the number of entities.
    """
    criteria = dict(criteria or {})
    criteria_windows = dict(criteria_windows or windows)
    low = start - dt.timedelta(days=window - 1)
    rows = daily.where((F.col(day_col) >= F.lit(low)) & (F.col(day_col) <= F.lit(end)))
    crit_tmp = {name: f"_met_{i}" for i, name in enumerate(criteria)}
    rows = rows.select("*", *[F.when(cond, F.col(day_col)).alias(crit_tmp[n]) for n, cond in criteria.items()])
    by_id = Window.partitionBy(id_col).orderBy(day_col)
    running = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for tmp in crit_tmp.values():
        rows = rows.withColumn(tmp, F.max(F.col(tmp)).over(running))
    rows = rows.withColumn("_next", F.lead(day_col).over(by_id))
    rows = rows.withColumn("_from", F.greatest(F.col(day_col), F.lit(start))).withColumn(
        "_to",
        F.least(
            F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(end)),
            F.date_add(F.col(day_col), window - 1),
            F.lit(end),
        ),
    )
    rows = rows.where(F.col("_from") <= F.col("_to"))
    if keep is not None:
        rows = rows.where(F.coalesce(keep, F.lit(False)))
    reduced = rows.groupBy(
        F.col(day_col).alias("_seen"),
        "_from",
        "_to",
        *[F.col(t) for t in crit_tmp.values()],
        *[expr.alias(name) for name, expr in groups.items()],
    ).agg(F.count(F.lit(1)).alias("_n"))
    expanded = reduced.withColumn(out_day, F.explode(F.sequence(F.col("_from"), F.col("_to"))))

    def within(since: str, n: int) -> Column:
        return F.sum(F.when(F.datediff(F.col(out_day), F.col(since)) < n, F.col("_n")).otherwise(0)).cast("long")

    measures = [within("_seen", n).alias(name) for name, n in windows.items()]
    measures += [
        within(tmp, n).alias(f"{prefix}{name}") for prefix, tmp in crit_tmp.items() for name, n in criteria_windows.items()
    ]
    return expanded.groupBy(out_day, *groups).agg(*measures)
