"""Shaping raw events: conforming sources, recoding dimensions, splicing tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_events(sources: Sequence[tuple[DataFrame, Mapping[str, Column]]]) -> DataFrame:
    """Map differently shaped sources to one schema and stack them, duplicates kept.

    Each source comes with an ordered mapping of output column to expression; a
    field a source lacks is given as a typed NULL by the caller.
    """
    frames = [df.select(*[expr.alias(name) for name, expr in mapping.items()]) for df, mapping in sources]
    return reduce(lambda a, b: a.unionByName(b), frames)


def recode(c: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Exact-match recoding of a string column; everything else, NULL included, becomes ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for src, dst in mapping.items():
        out = F.when(col == F.lit(src), F.lit(dst)) if out is None else out.when(col == F.lit(src), F.lit(dst))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def splice_at_cutover(history: DataFrame, live: DataFrame, day_col: str, cutover: dt.date) -> DataFrame:
    """Rows of ``history`` before ``cutover`` and of ``live`` from it on; nothing is merged."""
    return history.where(F.col(day_col) < F.lit(cutover)).unionByName(live.where(F.col(day_col) >= F.lit(cutover)))


def stored_plus_live(stored: DataFrame, live: DataFrame, day_col: str, newest_day: dt.date) -> DataFrame:
    """Stored rows of the days before ``newest_day`` plus freshly computed rows of that day.

    Stored rows of the newest day, if any, are ignored, so readers never wait for the
    newest day to be stored and never see it twice.
    """
    return stored.where(F.col(day_col) < F.lit(newest_day)).unionByName(
        live.where(F.col(day_col) == F.lit(newest_day))
    )
