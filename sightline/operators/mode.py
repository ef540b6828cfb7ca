"""Most frequent value per group, with an explicit tie rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def modal_values(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order: str,
    tie: str = "earliest",
) -> DataFrame:
    """Most frequent non-NULL value of each column in ``cols`` per group of ``keys``.

    ``order`` is a numeric column giving each row's position in time. Among equally
    frequent values, ``tie="earliest"`` prefers the value whose first row is earliest,
    ``tie="latest"`` the value whose last row is latest; a remaining tie goes to the
    smaller value. A column that is NULL on every row of a group gives NULL.

    The groups are never collected: rows are unpivoted to (group, column, value),
    counted with a partial aggregate before the shuffle, and the winner per column is
    picked with ``min_by``. A group holding a large share of all rows therefore costs
    one small partial row per map task and distinct value. Groups where every column
    is NULL are absent from the result; join it to the group set.
    """
    if tie not in ("earliest", "latest"):
        raise ValueError("tie must be 'earliest' or 'latest'")
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = F.array(
        *[F.struct(F.lit(i).alias("_col"), F.col(c).cast("string").alias("_val")) for i, c in enumerate(cols)]
    )
    long_form = df.select(*keys, F.col(order).cast("long").alias("_ord"), F.inline(entries)).where(
        F.col("_val").isNotNull()
    )
    counted = long_form.groupBy(*keys, "_col", "_val").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_ord").alias("_first"), F.max("_ord").alias("_last")
    )
    when_pos = F.col("_first") if tie == "earliest" else -F.col("_last")
    rank = F.struct((-F.col("_n")).alias("n"), when_pos.alias("t"), F.col("_val").alias("v"))
    picks = [
        F.min_by(F.col("_val"), F.when(F.col("_col") == i, rank)).cast(types[c]).alias(c)
        for i, c in enumerate(cols)
    ]
    return counted.groupBy(*keys).agg(*picks)


def rollup_with_modes(
    df: DataFrame,
    keys: Sequence[str],
    mode_cols: Sequence[str],
    order: str,
    tie: str = "earliest",
    sums: dict | None = None,
    mins: dict | None = None,
) -> DataFrame:
    """One row per group: sums and minimums of per-row expressions plus the modal value of
    each column in ``mode_cols`` (tie rule as in :func:`modal_values`).

    Most columns have one value in a whole group, which is then the modal one. Only columns
    whose values differ within the group are unpivoted to (group, column, value) and counted,
    so the rows to count grow with the differences, not with the number of columns. Output:
    keys, then ``sums``, ``mins`` and ``mode_cols`` in that order.

    Rows are shuffled once, on ``keys``. Input that is already partitioned on some of the
    keys (typically the entity id) isn't shuffled at all and stays partitioned that way, so a
    later per-entity window (the last-seen state) needs no shuffle either.
    """
    if tie not in ("earliest", "latest"):
        raise ValueError("tie must be 'earliest' or 'latest'")
    sums, mins = dict(sums or {}), dict(mins or {})
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    measure_names = [*sums, *mins]
    n_sums, n_measures = len(sums), len(measure_names)
    # The wide expressions below are written as SQL text so that building the plan costs
    # one call per expression rather than one per column reference.
    group = f"OVER (PARTITION BY {', '.join(f'`{k}`' for k in keys)})"
    rows = df.select(
        *keys,
        F.col(order).cast("long").alias("_ord"),
        *mode_cols,
        *[F.coalesce(expr, F.lit(0)).cast("long").alias(f"_in{i}") for i, expr in enumerate(sums.values())],
        *[expr.cast("long").alias(f"_in{n_sums + i}") for i, expr in enumerate(mins.values())],
    ).selectExpr("*", *[f"{f}(`{c}`) {group} AS _{f}{i}" for i, c in enumerate(mode_cols) for f in ("min", "max")])
    same = ", ".join(f"'_s{i}', CASE WHEN _min{i} = _max{i} THEN _min{i} END" for i in range(len(mode_cols)))
    same = f"named_struct('_s', 0{', ' if same else ''}{same})"
    none = "".join(f", '_m{i}', CAST(NULL AS BIGINT)" for i in range(n_measures))
    measures = "".join(f", '_m{i}', _in{i}" for i in range(n_measures))
    entries = [f"named_struct('_col', -1, '_val', CAST(NULL AS STRING), '_same', {same}{measures})"]
    entries += [
        f"CASE WHEN _min{i} <> _max{i} AND `{c}` IS NOT NULL THEN "
        f"named_struct('_col', {i}, '_val', CAST(`{c}` AS STRING), '_same', NULL{none}) END"
        for i, c in enumerate(mode_cols)
    ]
    long_form = rows.select(*keys, "_ord", F.expr(f"inline(array_compact(array({', '.join(entries)})))"))
    # A group has one ``_same``, so grouping by it adds no groups.
    counted = long_form.groupBy(*keys, "_col", "_val", "_same").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_ord").alias("_first"),
        F.max("_ord").alias("_last"),
        *[F.expr(f"{'sum' if i < n_sums else 'min'}(_m{i})").alias(f"_m{i}") for i in range(n_measures)],
    )
    when_pos = "_first" if tie == "earliest" else "-_last"
    rank = f"named_struct('n', -_n, 't', {when_pos}, 'v', _val)"
    folded = [F.expr(f"max(CASE WHEN _col = -1 THEN _m{i} END)").alias(name) for i, name in enumerate(measure_names)]
    picks = [F.expr(f"min_by(_val, CASE WHEN _col = {i} THEN {rank} END)").alias(f"_pick{i}") for i in range(len(mode_cols))]
    modes = [f"coalesce(_same._s{i}, CAST(_pick{i} AS {types[c]})) AS `{c}`" for i, c in enumerate(mode_cols)]
    picked = counted.groupBy(*keys).agg(*folded, F.first("_same", ignorenulls=True).alias("_same"), *picks)
    return picked.selectExpr(*[f"`{c}`" for c in (*keys, *measure_names)], *modes)
