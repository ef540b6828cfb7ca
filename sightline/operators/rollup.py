"""Aggregates used to collapse events to one row per entity and day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.constants import COUNTER_MAX, COUNTER_MIN, UNIX_DATE_MAX, UNIX_DATE_MIN


def guarded_sum(c: Column | str, lo: int = COUNTER_MIN, hi: int = COUNTER_MAX) -> Column:
    """Sum of the values within ``[lo, hi]``; other values and NULL add 0, so never NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(F.when(col.between(lo, hi), col).otherwise(F.lit(0))).cast("long")


def in_counter_range(c: Column | str, lo: int = COUNTER_MIN, hi: int = COUNTER_MAX) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.between(lo, hi)


def safe_unix_date(days: Column) -> Column:
    """Days since 1970-01-01 as a date; NULL outside years 1 to 9999 instead of an error."""
    return F.when(
        days.between(UNIX_DATE_MIN, UNIX_DATE_MAX), F.date_from_unix_date(days.cast("int"))
    )


def any_match(cond: Column) -> Column:
    """True when some row of the group meets ``cond``; false, never NULL, otherwise."""
    return F.count_if(F.coalesce(cond, F.lit(False))) > 0
