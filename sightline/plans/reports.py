"""Reports over the family datasets: rankings, experiment views, data quality, cross-family
tables, interval estimates and sketch-based approximate counts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.constants import (
    CANARY_CLIENT_ID,
    COUNTER_MAX,
    COUNTER_MIN,
    ID_BUCKETS,
    MOBILE_APPS,
    MOBILE_OSES,
    UNIX_DATE_MAX,
    UNIX_DATE_MIN,
    WINDOW_DAYS,
)
from sightline.functions.arrays import key_value_get
from sightline.functions.ids import id_bucket
from sightline.operators.counts import windowed_distinct_estimates
from sightline.operators.mode import rollup_with_modes
from sightline.plans import mobile as mobile_plan


def top_by_day(daily: DataFrame, value: str, k: int = 10, day: str = "submission_date") -> DataFrame:
    """The ``k`` values with the most daily rows per day; ties by value in byte order.

    Counts are aggregated partially before the shuffle, and the top-k filter plans as
    a ``WindowGroupLimit``, so each day's ranking sees one row per distinct value.
    """
    counts = daily.where(F.col(value).isNotNull()).groupBy(day, value).agg(F.count(F.lit(1)).alias("clients"))
    w = Window.partitionBy(day).orderBy(F.col("clients").desc(), F.col(value).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(day, F.col("rank").cast("int").alias("rank"), value, "clients")


def flatten_experiments(pings: DataFrame, keys: dict[str, str]) -> DataFrame:
    """One column per chosen experiment key: the value of its first entry, NULL if absent."""
    return pings.select(
        "submission_date_s3",
        "client_id",
        F.col("metadata.document_id").alias("document_id"),
        *[key_value_get("experiments.key_value", key).alias(name) for key, name in keys.items()],
    )


def first_entry_per_key(kv: Column) -> Column:
    """Entries of a key/value list whose key is not NULL and did not occur earlier."""
    indexed = F.transform(kv, lambda e, i: F.struct(e["key"].alias("key"), e["value"].alias("value"), i.alias("i")))
    return F.filter(
        indexed,
        lambda s: s["key"].isNotNull() & ~F.exists(F.slice(kv, 1, s["i"]), lambda p: p["key"] == s["key"]),
    )


def experiment_enrollment(kept: DataFrame) -> DataFrame:
    """Distinct clients per day, experiment and branch; a client in two branches counts in both."""
    entries = kept.select(
        "submission_date_s3",
        F.lower("client_id").alias("client_id"),
        F.explode(first_entry_per_key(F.col("experiments.key_value"))).alias("e"),
    )
    return entries.groupBy(
        "submission_date_s3", F.col("e.key").alias("experiment"), F.col("e.value").alias("branch")
    ).agg(F.count_distinct("client_id").alias("clients"))


def experiment_results(
    pings: DataFrame, last_start: dt.date, window: int = WINDOW_DAYS, control: str = "control", z: float = 1.96
) -> DataFrame:
    """Active days of each experiment branch's clients, and the difference from the control branch.

    A client belongs to the branch of its earliest ping that names one (equal times: the smaller name) and
    is followed for ``window`` days from that ping's day; later starts than ``last_start`` are left out. The
    interval is that of a difference of two means. ``pings`` has lower-case client ids.
    """
    day = F.col("submission_date_s3")
    named = pings.select("client_id", day.alias("day"), F.col("metadata.timestamp").alias("ts"), F.explode(
        first_entry_per_key(F.col("experiments.key_value"))
    ).alias("e")).where("e.value is not null")
    earliest = F.min(F.struct("day", F.col("ts").isNull().alias("untimed"), "ts", F.col("e.value").alias("branch")))
    enrolled = named.groupBy("client_id", F.col("e.key").alias("experiment")).agg(earliest.alias("first"))
    enrolled = enrolled.where(F.col("first.day") <= F.lit(last_start))
    days = pings.select("client_id", day.alias("day")).distinct()
    in_time = F.col("day").between(F.col("first.day"), F.date_add("first.day", window - 1))
    active = enrolled.join(days, "client_id").where(in_time).groupBy("client_id", "experiment", F.col("first.branch").alias("branch")).agg(
        F.count(F.lit(1)).alias("active_days")
    )
    results = active.groupBy("experiment", "branch").agg(
        F.count(F.lit(1)).alias("clients"), F.avg("active_days").alias("mean_active_days"), F.stddev_samp("active_days").alias("sd_active_days")
    )
    same = Window.partitionBy("experiment")  # one row per branch
    is_control = F.col("branch") == control
    own_error = F.col("sd_active_days") ** 2 / F.col("clients")
    results = results.withColumn("effect", F.when(~is_control, F.col("mean_active_days") - F.max(F.when(is_control, F.col("mean_active_days"))).over(same)))
    half = z * F.sqrt(own_error + F.max(F.when(is_control, own_error)).over(same))
    return results.select("*", (F.col("effect") - half).alias("effect_low"), (F.col("effect") + half).alias("effect_high"))


def ping_rejects(pings: DataFrame, canary: str = CANARY_CLIENT_ID) -> DataFrame:
    """Per day and cleaning rule, how many pings or values the daily rollup leaves out.

    Two per-day aggregates (raw pings, and deduplicated pings) are joined on the day,
    then unpivoted to one row per reason, zeros included.
    """
    day = "submission_date_s3"
    raw = pings.groupBy(day).agg(
        F.count_if(F.col("client_id").isNull()).cast("long").alias("null_client_id"),
        F.count_if(F.col("client_id").isNotNull()).cast("long").alias("_with_id"),
    )
    deduped = mobile_plan.dedup_pings(pings)
    is_canary = F.lower(F.col("client_id")) == F.lit(canary)
    remaining = ~is_canary

    def out_of_range(c: str) -> Column:
        return F.when(remaining & F.col(c).isNotNull() & ~F.col(c).between(COUNTER_MIN, COUNTER_MAX), 1).otherwise(0)

    kept = deduped.groupBy(day).agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(is_canary).cast("long").alias("canary"),
        F.sum(out_of_range("sessions") + out_of_range("durations") + out_of_range("flash_usage"))
        .cast("long")
        .alias("counter_out_of_range"),
        F.count_if(
            remaining
            & F.col("profile_date").isNotNull()
            & ~F.col("profile_date").between(UNIX_DATE_MIN, UNIX_DATE_MAX)
        )
        .cast("long")
        .alias("profile_date_out_of_range"),
    )
    joined = raw.join(kept, day, "left").select(
        day,
        "null_client_id",
        (F.col("_with_id") - F.coalesce(F.col("_kept"), F.lit(0))).cast("long").alias("duplicate_document"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("canary", "counter_out_of_range", "profile_date_out_of_range")],
    )
    reasons = ["null_client_id", "duplicate_document", "canary", "counter_out_of_range", "profile_date_out_of_range"]
    entries = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows")) for r in reasons])
    return joined.select(day, F.inline(entries))


def modal_country_per_client(daily: DataFrame) -> DataFrame:
    """Each client's most frequent daily country (ties to the latest occurrence) and day count,
    in one pass over the daily rows."""
    rolled = rollup_with_modes(
        daily.select("client_id", "country", F.unix_date("submission_date").alias("_d")),
        ["client_id"],
        ["country"],
        "_d",
        tie="latest",
        sums={"days": F.lit(1)},
    )
    return rolled.select("client_id", "country", "days")


def entity_buckets(ids_by_family: dict[str, DataFrame], buckets: int = ID_BUCKETS) -> DataFrame:
    """Distinct (family, id) with the id's stable bucket; each input has one column ``id``."""
    frames = [df.select(F.lit(family).alias("family"), "id") for family, df in ids_by_family.items()]
    ids = frames[0]
    for f in frames[1:]:
        ids = ids.unionByName(f)
    return ids.where(F.col("id").isNotNull()).distinct().select("family", "id", id_bucket("id", buckets).alias("id_bucket"))


def by_country(family: str, cells: DataFrame) -> DataFrame:
    """A family's cells summed per day and country, labelled with the family."""
    return cells.groupBy("submission_date", "country").agg(
        *[F.sum(m).cast("long").alias(m) for m in ("mau", "wau", "dau")]
    ).select(F.lit(family).alias("family"), "submission_date", "country", "mau", "wau", "dau")


def stickiness(family: str, totals: DataFrame, product: Column) -> DataFrame:
    """Daily over 28-day and weekly over 28-day actives; NULL ratios when mau is 0."""
    mau = F.col("mau")
    return totals.select(
        F.lit(family).alias("family"),
        product.alias("product"),
        "submission_date",
        "mau",
        "wau",
        "dau",
        F.when(mau != 0, F.col("dau") / mau).alias("dau_per_mau"),
        F.when(mau != 0, F.col("wau") / mau).alias("wau_per_mau"),
    )


def bucket_intervals(
    cells: DataFrame, buckets: int = ID_BUCKETS, z: float = 1.96, by: tuple = ("submission_date", "product")
) -> DataFrame:
    """mau per day (and product) with an interval from the spread of the id buckets.

    Buckets without cells count as 0: the sample variance is taken from the sum and
    sum of squares over ``buckets`` values, so empty buckets need no rows.
    """
    per_bucket = cells.groupBy(*by, "id_bucket").agg(F.sum("mau").alias("m"))
    n = float(buckets)
    totals = per_bucket.groupBy(*by).agg(
        F.sum("m").cast("long").alias("mau"), F.sum(F.col("m") * F.col("m")).cast("double").alias("_sq")
    )
    variance = (F.col("_sq") - F.col("mau") * F.col("mau") / n) / (n - 1)
    sd = F.sqrt(F.greatest(variance, F.lit(0.0)))
    half = F.lit(z * math.sqrt(n)) * F.col("bucket_sd")
    return totals.withColumn("bucket_sd", sd).select(
        *by, "mau", "bucket_sd", (F.col("mau") - half).alias("mau_low"), (F.col("mau") + half).alias("mau_high")
    )


def duration_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 / p99 of the day's per-client durations (rank error 1/accuracy)."""
    q = F.percentile_approx("durations", [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("submission_date").agg(F.count(F.lit(1)).alias("clients"), q.alias("_q")).select(
        "submission_date",
        "clients",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def client_days_approx(daily: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct clients per country over all days, and exact client-days."""
    return daily.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_k)).cast("long").alias("clients"),
        F.count(F.lit(1)).alias("client_days"),
    )


def newest_row_span(daily: DataFrame, id_col: str, day_col: str, window: int = WINDOW_DAYS) -> DataFrame:
    """Adds ``_span``: for how many days after its own (0 .. window - 1) each daily row stays
    its entity's newest row. One shuffle on the id, no expansion of rows."""
    w = Window.partitionBy(id_col).orderBy(day_col)
    gap = F.datediff(F.lead(day_col).over(w), F.col(day_col)) - 1
    return daily.withColumn("_span", F.least(F.coalesce(gap, F.lit(window - 1)), F.lit(window - 1)))


def desktop_mau_approx(daily: DataFrame, start: dt.date, end: dt.date, threshold: int = 5) -> DataFrame:
    """Approximate desktop mau / wau / dau and engaged variants per day, from sketches built
    in one pass over the daily rows."""
    rows = daily.select("client_id", "submission_date_s3", "scalar_parent_browser_engagement_total_uri_count_sum")
    rows = rows.where(F.col("client_id").isNotNull())
    engaged = F.col("scalar_parent_browser_engagement_total_uri_count_sum") >= threshold
    out = windowed_distinct_estimates(
        rows, "client_id", "submission_date_s3", start, end, variants={"visited_5_uri_": engaged}
    )
    return out.select(
        "submission_date", "mau", "wau", "dau", "visited_5_uri_mau", "visited_5_uri_wau", "visited_5_uri_dau"
    )


def mobile_mau_approx(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Approximate mobile mau / wau / dau per day and product; a client belongs to the
    product of its newest daily row, which must be an allowed app and OS."""
    spans = newest_row_span(daily.select("client_id", "submission_date", "app_name", "os"), "client_id", "submission_date")
    allowed = spans.where(F.col("app_name").isin(list(MOBILE_APPS)) & F.col("os").isin(list(MOBILE_OSES)))
    allowed = allowed.withColumn("product", mobile_plan.product_name(F.col("app_name"), F.col("os")))
    return windowed_distinct_estimates(
        allowed, "client_id", "submission_date", start, end, group_cols=["product"], span_col="_span"
    ).select("submission_date", "product", "mau", "wau", "dau")


def account_mau_approx_by_country(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Approximate account mau and dau per day and the country of the newest daily row."""
    spans = newest_row_span(daily.select("user_id", "submission_date", "country"), "user_id", "submission_date")
    return windowed_distinct_estimates(
        spans, "user_id", "submission_date", start, end, group_cols=["country"], windows={"mau": 28, "dau": 1}, span_col="_span"
    ).select("submission_date", "country", "mau", "dau")
