"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import new_run_folder
from sightline.sources.tables import day_span


def span_of(df: DataFrame, day_col: str, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    """The requested range, with missing ends taken from the table's own span."""
    if start is not None and end is not None:
        return start, end
    lo, hi = day_span(df, F.col(day_col))
    return start or lo, end or hi


def run_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_folder(spark, job)


def day_before(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=1)
