"""Counts per day of rows that hold for a span of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def counts_by_day(
    rows: DataFrame,
    spans: Mapping[str, tuple[Column, Column]],
    start: dt.date,
    end: dt.date,
    groups: Sequence[str] = (),
    out_day: str = "submission_date",
) -> DataFrame:
    """For every day of ``[start, end]``, how many rows hold on it.

    ``spans`` names the counts and gives the first and last day (both included) on which a row
    holds for it. A NULL end, or a last day before the first, means never. Without ``groups`` every
    day has a row, counts of 0 included; with them, only days and groups with a count other than 0.

    Rows are counted per combination of spans before the shuffle. A span then adds one on its first
    day and takes it back after its last, and running sums give the counts. So the work after the
    first aggregate grows with days, not with rows, and no row is repeated for the days it spans.
    """
    names = list(spans)
    edges = [
        F.when((first <= last) & (last >= F.lit(start)) & (first <= F.lit(end)), F.struct(
            F.greatest(first, F.lit(start)).alias("first"), F.date_add(last, 1).alias("after")
        )).alias(f"_span{i}")
        for i, (first, last) in enumerate(spans.values())
    ]
    keys = [f"_span{i}" for i in range(len(names))]
    combined = rows.select(*groups, *edges).groupBy(*groups, *keys).agg(F.count(F.lit(1)).alias("_n"))
    changes = [
        F.struct(F.lit(i).alias("_i"), F.col(f"{key}.{edge}").alias(out_day), (F.col("_n") * sign).alias("_change"))
        for i, key in enumerate(keys)
        for edge, sign in (("first", 1), ("after", -1))
    ]
    changes = combined.select(*groups, F.inline(F.array(*changes))).where(F.col(out_day) <= F.lit(end))
    if not groups:  # every day gets a row
        days = rows.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(out_day))
        changes = changes.unionByName(days.select(F.lit(0).alias("_i"), out_day, F.lit(0).cast("bigint").alias("_change")))
    daily = changes.groupBy(*groups, out_day).agg(
        *[F.sum(F.when(F.col("_i") == i, F.col("_change")).otherwise(0)).alias(name) for i, name in enumerate(names)]
    )
    order = Window.partitionBy(*groups).orderBy(out_day)  # at most one row per day
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = daily.select(
        *groups, out_day, *[F.sum(name).over(so_far).cast("bigint").alias(name) for name in names],
        F.coalesce(F.date_sub(F.lead(out_day).over(order), 1), F.lit(end)).alias("_until"),
    )
    counts = counts.withColumn(out_day, F.explode(F.sequence(out_day, "_until"))).drop("_until")
    if groups:
        counts = counts.where(F.greatest(*[F.col(name) for name in names], F.lit(0)) > 0)
    return counts.select(out_day, *groups, *names)
