"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def dedup_latest(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    tie_break: Sequence[Column | str] = (),
) -> DataFrame:
    """The newest row per key: the row with the greatest ``order`` values.

    NULL key values form their own group. Rows that tie on ``order`` are ranked by
    ``tie_break`` (ascending, NULLs last), so the kept row does not depend on how the
    input is split into tasks and reruns keep the same copy. A ``row_number() == 1``
    filter plans as a partial ``WindowGroupLimit`` before the shuffle, so each map
    task forwards at most one row per key and a heavily resent key stays cheap.
    """
    ordering = [c.desc() for c in _cols(order)] + [c.asc_nulls_last() for c in _cols(tie_break)]
    w = Window.partitionBy(*_cols(keys)).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def drop_exact_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing the key are known to be identical copies.

    Copies are aggregated before and after the shuffle, so each map task forwards one row per
    key. Only the columns that later steps use are read.
    """
    return df.dropDuplicates(list(keys))
