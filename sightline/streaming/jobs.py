"""Streaming jobs over the raw tables read as file streams.

Each job takes ``(spark, data_dir)``; ``paths`` can point a table at another stream
location (a folder that receives files), ``max_files_per_trigger`` sizes micro-batches,
and ``out_dir`` names the folder holding checkpoint and results (rerunning with the
same ``out_dir`` resumes). Each returns the stored result as it stands when the
available input has been consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.ids import utc_day
from sightline.jobs.common import run_folder
from sightline.plans import accounts as accounts_plan
from sightline.plans import mobile as mobile_plan
from sightline.sources import schemas
from sightline.sources.tables import days_between, path_exists, read_days, write_days
from sightline.streaming.common import (
    days_in,
    newest_version,
    read_batch_days,
    read_batches,
    read_stream,
    run_until_caught_up,
    stream_paths,
    write_batch,
    write_batch_by_day,
)

LOGS = {"auth": "account_auth_log", "content": "account_content_log", "bounce": "account_bounce_log"}
LOG_SCHEMAS = {"auth": schemas.ACCOUNT_LOG, "content": schemas.ACCOUNT_LOG, "bounce": schemas.ACCOUNT_BOUNCE_LOG}

FLAT_EVENTS = (
    "log string, insertId string, submission_timestamp timestamp, receive_timestamp timestamp, "
    "user_id string, country string, event_type string, day date"
)


def _log_streams(spark, data_dir, paths, max_files) -> DataFrame:
    """The three logs as one stream of flat entries with their log name and UTC day."""
    locations = stream_paths(data_dir, list(LOGS.values()), paths)
    frames = []
    for log, name in LOGS.items():
        s = read_stream(spark, locations[name], LOG_SCHEMAS[log], max_files)
        f = "jsonPayload.fields."
        frames.append(
            s.select(
                F.lit(log).alias("log"),
                "insertId",
                F.col("timestamp").alias("submission_timestamp"),
                F.col("receiveTimestamp").alias("receive_timestamp"),
                F.col(f + "user_id").alias("user_id"),
                (F.col(f + "country") if log != "bounce" else F.lit(None).cast("string")).alias("country"),
                F.col(f + "event_type").alias("event_type"),
                utc_day("timestamp").alias("day"),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def account_events_stream_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, paths: dict | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each account log entry exactly once, with the earliest receive time of its copies.

    Per micro-batch: copies inside the batch collapse to the earliest received; entries
    already stored by earlier batches are removed with an anti-join restricted to the
    batch's event days (copies share their timestamp, hence their day); the rest is
    appended in the batch's own folder.
    """
    folder = run_folder(spark, "account_events_stream_dedup", out_dir)
    root = f"{folder}/entries"

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        w = Window.partitionBy("log", "insertId").orderBy(F.col("receive_timestamp").asc())
        first = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
        earlier = read_batch_days(spark, root, FLAT_EVENTS, "day", days_in(df, "day"), before=batch_id)
        if earlier is not None:
            first = first.join(earlier.select("log", "insertId"), ["log", "insertId"], "left_anti")
        write_batch_by_day(first, root, batch_id, "day")
        df.unpersist()

    run_until_caught_up(_log_streams(spark, data_dir, paths, max_files_per_trigger), f"{folder}/checkpoint", batch)
    stored = read_batches(spark, root, FLAT_EVENTS)
    cols = ["log", "insertId", "submission_timestamp", "receive_timestamp", "user_id", "country", "event_type"]
    if stored is None:
        return spark.createDataFrame([], FLAT_EVENTS).select(*cols)
    return stored.select(*cols)


def mobile_pings_stream_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, paths: dict | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Newest copy of each ping per (client id as sent, day, document id), kept current as
    pings stream in. Each batch stores its own winners; reading resolves the winners
    across batches with the same deterministic rule, so batch sizes and restarts do
    not change the result."""
    folder = run_folder(spark, "mobile_pings_stream_dedup", out_dir)
    root = f"{folder}/pings"
    location = stream_paths(data_dir, ["mobile_core_pings"], paths)["mobile_core_pings"]

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch_by_day(mobile_plan.dedup_pings(df), root, batch_id, "submission_date_s3")

    run_until_caught_up(read_stream(spark, location, schemas.MOBILE_CORE_PINGS, max_files_per_trigger), f"{folder}/checkpoint", batch)
    stored = read_batches(spark, root, schemas.MOBILE_CORE_PINGS)
    if stored is None:
        return spark.createDataFrame([], schemas.MOBILE_CORE_PINGS)
    return mobile_plan.dedup_pings(stored.drop("batch_id")).select(*schemas.column_names(schemas.MOBILE_CORE_PINGS))


def mobile_stream_clients_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, paths: dict | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The mobile daily rollup kept current as pings stream in.

    Each batch stores its pings, then recomputes the rows of the (day, client) pairs it
    touched from all stored pings of those pairs, and stores them as a new version;
    reading takes the newest version per pair. Work per batch is bounded by the days
    the batch touches.
    """
    folder = run_folder(spark, "mobile_stream_clients_daily", out_dir)
    pings_root, daily_root = f"{folder}/pings", f"{folder}/clients_daily"
    location = stream_paths(data_dir, ["mobile_core_pings"], paths)["mobile_core_pings"]

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        write_batch_by_day(df, pings_root, batch_id, "submission_date_s3")
        touched = df.where(F.col("client_id").isNotNull()).select(
            F.col("submission_date_s3"), F.lower("client_id").alias("_lower_id")
        ).distinct()
        days = days_in(df, "submission_date_s3")
        stored = read_batch_days(spark, pings_root, schemas.MOBILE_CORE_PINGS, "submission_date_s3", days)
        if stored is not None:
            stored = stored.drop("batch_id").withColumn("_lower_id", F.lower("client_id")).join(
                touched, ["submission_date_s3", "_lower_id"], "left_semi"
            ).drop("_lower_id")
            write_batch_by_day(mobile_plan.clients_daily(stored), daily_root, batch_id, "submission_date")
        df.unpersist()

    run_until_caught_up(read_stream(spark, location, schemas.MOBILE_CORE_PINGS, max_files_per_trigger), f"{folder}/checkpoint", batch)
    stored = read_batches(spark, daily_root, schemas.MOBILE_CLIENTS_DAILY)
    if stored is None:
        return spark.createDataFrame([], schemas.MOBILE_CLIENTS_DAILY)
    return newest_version(stored, ["submission_date", "client_id"]).select(*schemas.column_names(schemas.MOBILE_CLIENTS_DAILY))


COUNTS = "day date, user_id string, country string, n bigint, first_ord bigint"


def account_events_stream_users_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, paths: dict | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The account daily rollup kept current from the three log streams; late entries
    update their own day, however late they are.

    Each micro-batch stores its own event counts per (UTC day, account, country) with the
    first event's time. Counts add up, so the rollup is folded from their sum over the
    batches. A replayed batch overwrites its folder, so nothing is lost or counted twice,
    and the three logs may be read at any pace.
    """
    folder = run_folder(spark, "account_events_stream_users_daily", out_dir)
    root = f"{folder}/counts"
    active = accounts_plan.active_events(_log_streams(spark, data_dir, paths, max_files_per_trigger))

    def batch(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("day", "user_id", "country").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("submission_timestamp")).alias("first_ord")
        )
        write_batch_by_day(counts, root, batch_id, "day")

    run_until_caught_up(active, f"{folder}/checkpoint", batch)
    stored = read_batches(spark, root, COUNTS)
    if stored is None:
        return spark.createDataFrame([], schemas.ACCOUNT_USERS_DAILY)
    total = stored.groupBy("day", "user_id", "country").agg(F.sum("n").alias("n"), F.min("first_ord").alias("first_ord"))
    return accounts_plan.fold_country_counts(total).select(*schemas.column_names(schemas.ACCOUNT_USERS_DAILY))


def account_stream_live_dau(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, paths: dict | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct active accounts per UTC day, updated as entries stream in; late entries
    update their own day.

    Each micro-batch stores its distinct (day, account) pairs; an account counts once per
    day over all batches.
    """
    folder = run_folder(spark, "account_stream_live_dau", out_dir)
    root = f"{folder}/active"
    active = accounts_plan.active_events(_log_streams(spark, data_dir, paths, max_files_per_trigger))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch_by_day(df.select("day", "user_id").distinct(), root, batch_id, "day")

    run_until_caught_up(active, f"{folder}/checkpoint", batch)
    stored = read_batches(spark, root, "day date, user_id string")
    if stored is None:
        return spark.createDataFrame([], "submission_date date, dau bigint")
    pairs = stored.select(F.col("day").alias("submission_date"), "user_id").distinct()
    return pairs.groupBy("submission_date").agg(F.count(F.lit(1)).alias("dau"))


def mobile_stream_watermarked_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    paths: dict | None = None,
    max_files_per_trigger: int | None = None,
    allowed_lateness_days: int = 1,
) -> DataFrame:
    """Mobile daily rollup that finalizes a day once the stream has moved
    ``allowed_lateness_days`` past it, and ignores pings for finalized days.

    The watermark is the newest submission day seen minus the allowance; it is stored
    with each batch, so a restart continues with the same watermark. Finalized days
    are computed once from the stored pings of those days and written as partitions.
    """
    folder = run_folder(spark, "mobile_stream_watermarked_daily", out_dir)
    pings_root, daily_root, marks_root = f"{folder}/pings", f"{folder}/clients_daily", f"{folder}/watermarks"
    location = stream_paths(data_dir, ["mobile_core_pings"], paths)["mobile_core_pings"]
    lateness = dt.timedelta(days=allowed_lateness_days)

    def batch(df: DataFrame, batch_id: int) -> None:
        marks = read_batches(spark, marks_root, "newest_day date, final_before date", before=batch_id)
        prev = marks.agg(F.max("newest_day").alias("n"), F.max("final_before").alias("f")).first() if marks else None
        newest, final_before = (prev["n"], prev["f"]) if prev else (None, None)
        on_time = df if final_before is None else df.where(F.col("submission_date_s3") >= F.lit(final_before))
        write_batch_by_day(on_time, pings_root, batch_id, "submission_date_s3")
        batch_newest = on_time.agg(F.max("submission_date_s3")).first()[0]
        newest = max(d for d in (newest, batch_newest) if d is not None) if (newest or batch_newest) else None
        if newest is None:
            return
        new_final_before = newest - lateness
        done_from = final_before or read_batches(spark, pings_root, schemas.MOBILE_CORE_PINGS).agg(
            F.min("submission_date_s3")
        ).first()[0]
        if done_from is not None and done_from < new_final_before:
            closing = days_between(done_from, new_final_before - dt.timedelta(days=1))
            stored = read_batch_days(spark, pings_root, schemas.MOBILE_CORE_PINGS, "submission_date_s3", closing)
            if stored is not None:
                daily = mobile_plan.clients_daily(stored.drop("batch_id"), closing[0], closing[-1])
                write_days(daily, daily_root, "submission_date", closing)
        final = max(new_final_before, final_before) if final_before else new_final_before
        write_batch(
            spark.createDataFrame([(newest, final)], "newest_day date, final_before date"), marks_root, batch_id
        )

    run_until_caught_up(read_stream(spark, location, schemas.MOBILE_CORE_PINGS, max_files_per_trigger), f"{folder}/checkpoint", batch)
    if not path_exists(spark, daily_root):
        return spark.createDataFrame([], schemas.MOBILE_CLIENTS_DAILY)
    return read_days(spark, daily_root, schemas.MOBILE_CLIENTS_DAILY, "submission_date")
