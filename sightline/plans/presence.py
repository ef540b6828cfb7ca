"""How the set of 28-day actives changes: flows between days, late corrections, overlap of two
sources and regularity of use. None of these repeats an id for the days on which it counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.constants import ACTIVITY_WINDOWS, WINDOW_DAYS
from sightline.operators.spans import counts_by_day


def presence(id_days: DataFrame, start: dt.date, end: dt.date, window: int = WINDOW_DAYS) -> DataFrame:
    """``id, first, last``: for each active day of an id, the days of ``[start, end]`` on which it is
    in the state because of it. ``id_days`` holds ``id`` and ``day``, without repeats."""
    spans = id_days.select(
        "id",
        F.greatest("day", F.lit(start)).alias("first"),
        F.least(F.date_add("day", window - 1), F.lit(end)).alias("last"),
    )
    return spans.where("first <= last")


def daily_flows(family: str, spans: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day the size of the active set and the ids that are new, returned or lost.

    Overlapping and adjoining spans of an id form one stretch of presence. A stretch's start is new
    if it is the id's first, else a return; the day after its end is a loss, unless the data end.
    """
    order = Window.partitionBy("id").orderBy("first", "last")  # later spans never end earlier
    spans = spans.select(
        "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("next")
    )
    gap_before = F.col("first") > F.date_add("before", 1)
    gap_after = F.col("next").isNull() | (F.col("next") > F.date_add("last", 1))
    start_day, loss_day = F.col("first"), F.date_add("last", 1)
    new, returned, lost = F.when(F.col("before").isNull(), start_day), F.when(gap_before, start_day), F.when(gap_after, loss_day)
    counts = counts_by_day(
        spans,
        {
            "mau": (start_day, F.least("last", F.date_sub("next", 1))),
            "new_ids": (new, new),
            "returned_ids": (returned, returned),
            "lost_ids": (lost, lost),
        },
        start,
        end,
    )
    return counts.select(F.lit(family).alias("family"), *counts.columns)


def active_day_counts(id_days: DataFrame, start: dt.date, end: dt.date, window: int = WINDOW_DAYS) -> DataFrame:
    """Per day and number of active days in the trailing window, how many ids have exactly that many.

    An active day adds one to its id's number and takes it back ``window`` days later. The number holds from
    one such change to the next.
    """
    changes = id_days.repartition("id").select(
        "id",
        F.inline(F.array(
            F.struct(F.col("day"), F.lit(1).alias("change")),
            F.struct(F.date_add("day", window).alias("day"), F.lit(-1).alias("change")),
        )),
    )
    changes = changes.groupBy("id", "day").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("id").orderBy("day")
    numbers = changes.select(
        "day",
        F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("active_days"),
        F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(end)).alias("until"),
    )
    return counts_by_day(
        numbers.where("active_days > 0"), {"clients": (F.col("day"), F.col("until"))}, start, end, ["active_days"]
    )


def revised_counts(
    known: DataFrame,
    start: dt.date,
    end: dt.date,
    waits: int = 4,
    windows: Mapping[str, int] = ACTIVITY_WINDOWS,
) -> DataFrame:
    """Actives of every day as they were known 0 to ``waits - 1`` days after it.

    ``known`` has one row per ``id`` and active ``day``, with the day ``known`` from which on any entry for it
    had arrived. After a wait of w days, an active day counts for D from the day before which it was too
    recent or unknown, to the end of the window. Where those spans overlap, the later active day counts.
    """
    later = Window.partitionBy("id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    first = {w: F.greatest("day", F.date_sub("known", w)) for w in range(waits)}
    spans = known.select(
        "day", *[first[w].alias(f"first{w}") for w in first],
        *[F.min(first[w]).over(later).alias(f"next{w}") for w in first],
    )
    counts = counts_by_day(
        spans,
        {
            f"{name}{w}": (F.col(f"first{w}"), F.least(F.date_add("day", size - 1), F.date_sub(f"next{w}", 1)))
            for w in first
            for name, size in windows.items()
        },
        start,
        end,
    )
    rows = [
        F.struct(F.lit(w).cast("bigint").alias("days_waited"), *[F.col(f"{name}{w}").alias(name) for name in windows]) for w in first
    ]
    return counts.select("submission_date", F.inline(F.array(*rows)))


def state_overlap(
    history: DataFrame, live: DataFrame, start: dt.date, end: dt.date, window: int = WINDOW_DAYS
) -> DataFrame:
    """Per day, how the states of two daily rollups (``user_id, submission_date, country``) agree.

    A user's rows of both sources are passed in order of time. Between two of them the newest
    row of each source stays in force, as long as it lies in the window; what holds there is counted for
    all those days at once.
    """
    rows = reduce(DataFrame.unionByName, (
        df.select("user_id", F.col("submission_date").alias("day"), *[
            (F.struct(F.col("submission_date").alias("day"), "country") if side == own else F.lit(None).cast("struct<day:date,country:string>")).alias(side)
            for side in ("history", "live")
        ])
        for own, df in (("history", history), ("live", live))
    ))
    order = Window.partitionBy("user_id").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "day", F.lead("day").over(order).alias("next"),
        *[F.last(side, ignorenulls=True).over(so_far).alias(side) for side in ("history", "live")],
    ).where("next is null or next > day")  # rows of one day count together
    day, until = F.col("day"), F.coalesce(F.date_sub("next", 1), F.lit(end))
    lasts = {side: F.when(F.col(side).isNotNull(), F.least(until, F.date_add(f"{side}.day", window - 1))) for side in ("history", "live")}
    both = F.when(lasts["history"].isNotNull() & lasts["live"].isNotNull(), F.least(*lasts.values()))
    today = {side: F.when(F.col(f"{side}.day") == day, day) for side in lasts}
    both_today = F.when(today["history"].isNotNull(), today["live"])
    differs = F.when(~F.col("history.country").eqNullSafe(F.col("live.country")), both)
    return counts_by_day(
        rows,
        {
            "history_mau": (day, lasts["history"]), "live_mau": (day, lasts["live"]), "shared_mau": (day, both),
            "history_dau": (day, today["history"]), "live_dau": (day, today["live"]), "shared_dau": (day, both_today),
            "country_differs": (day, differs),
        },
        start,
        end,
    )


def active_by_range(id_days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``first_day, last_day, active_ids`` for every range of days within ``[start, end]``: how many
    ids have an active day in it.

    An id counts for a range through its first active day there, which is the one whose previous active day
    lies before the range. So it is enough to count the ids by pairs of successive active days.
    """
    order = Window.partitionBy("id").orderBy("day")
    pairs = id_days.select("day", F.lag("day").over(order).alias("before")).groupBy("before", "day").agg(F.count(F.lit(1)).alias("n"))
    starts = F.sequence(F.coalesce(F.date_add("before", 1), F.lit(start)), F.col("day"))
    first_seen = pairs.select(F.explode(starts).alias("first_day"), F.col("day").alias("last_day"), "n")
    days = F.explode(F.sequence(F.lit(start), F.lit(end)))
    ranges = id_days.sparkSession.range(1).select(days.alias("first_day"))
    ranges = ranges.select("first_day", F.explode(F.sequence(F.col("first_day"), F.lit(end))).alias("last_day"), F.lit(0).cast("bigint").alias("n"))
    counts = first_seen.union(ranges).groupBy("first_day", "last_day").agg(F.sum("n").alias("n"))
    up_to = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("first_day", "last_day", F.sum("n").over(up_to).alias("active_ids"))
