"""Typed loading of the raw tables: declared schema, required fields, quarantine,
storage partitioned by day with per-day replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.ids import utc_day
from sightline.jobs.common import run_folder
from sightline.sources import schemas
from sightline.sources.tables import read_checked, read_typed, write_checked

LOG_TABLES = {"auth": "account_auth_log", "content": "account_content_log", "bounce": "account_bounce_log"}


EXTENSIONS = {"parquet": "parquet", "orc": "orc", "json": "json", "csv": "csv"}


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw table ``<name>.<ext>`` of the given format, read with its declared schema."""
    return read_typed(spark, f"{data_dir.rstrip('/')}/{name}.{EXTENSIONS[fmt]}", schemas.RAW_TABLES[name], fmt)


def _load(spark: SparkSession, data_dir: str, folder: str, name: str, day_col: str, fmt: str) -> DataFrame:
    """A raw table checked and stored by ``day_col`` below ``folder``; returns the complete rows as stored."""
    write_checked(read_input(spark, data_dir, name, fmt), schemas.REQUIRED_FIELDS[name], f"{folder}/{name}", day_col)
    return read_checked(spark, f"{folder}/{name}", schemas.RAW_TABLES[name])


def load_desktop(spark: SparkSession, data_dir: str, folder: str, fmt: str = "parquet") -> DataFrame:
    return _load(spark, data_dir, folder, "desktop_clients_daily", "submission_date_s3", fmt)


def load_mobile(spark: SparkSession, data_dir: str, folder: str, fmt: str = "parquet") -> DataFrame:
    return _load(spark, data_dir, folder, "mobile_core_pings", "submission_date_s3", fmt)


def flatten_log(df: DataFrame, log: str) -> DataFrame:
    f = "jsonPayload.fields."
    country = F.col(f + "country") if log != "bounce" else F.lit(None).cast("string")
    return df.select(
        F.lit(log).alias("log"),
        utc_day("timestamp").alias("day"),
        "timestamp",
        "receiveTimestamp",
        "insertId",
        F.col(f + "user_id").alias("user_id"),
        country.alias("country"),
        F.col(f + "event_type").alias("event_type"),
        F.col("jsonPayload").isNotNull().alias("has_payload"),
    )


def load_account_logs(spark: SparkSession, data_dir: str, folder: str, fmt: str = "parquet") -> DataFrame:
    """Each log checked and stored flat, partitioned by the UTC day of its event."""
    frames = []
    for log, name in LOG_TABLES.items():
        flat = flatten_log(read_input(spark, data_dir, name, fmt), log)
        payload = F.when(F.col("has_payload"), F.lit(True)).alias("jsonPayload")
        root = f"{folder}/account_logs/{log}"
        write_checked(flat.select("*", payload).drop("has_payload", "log"), schemas.REQUIRED_FIELDS[name], root, "day")
        frames.append(read_checked(spark, root, schemas.ACCOUNT_LOG_FLAT.replace("log string, ", "")).withColumn("log", F.lit(log)))
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return out.select(*schemas.column_names(schemas.ACCOUNT_LOG_FLAT))


def account_export_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Load the historical account export, partitioned by event date; return the stored rows."""
    folder = run_folder(spark, "account_export_load", out_dir)
    return _load(spark, data_dir, folder, "account_event_export", "event_date", fmt)


def desktop_daily_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Load the desktop daily table with its schema; return the stored rows."""
    return load_desktop(spark, data_dir, run_folder(spark, "desktop_daily_load", out_dir), fmt)


def mobile_pings_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Load the mobile core pings with their nested schema; return the stored rows."""
    return load_mobile(spark, data_dir, run_folder(spark, "mobile_pings_load", out_dir), fmt)


def account_logs_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Load the three account logs, flat and partitioned by event day; return the stored rows."""
    return load_account_logs(spark, data_dir, run_folder(spark, "account_logs_load", out_dir), fmt)


def stored_logs_as_events(loaded: DataFrame) -> DataFrame:
    """Stored flat logs in the conformed event layout of the live account jobs."""
    return loaded.select(
        F.col("timestamp").alias("submission_timestamp"), "user_id", "country", "event_type"
    )
