"""Stream sources, idempotent per-batch sinks and run helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.sources import schemas
from sightline.sources.tables import path_exists


def table_stream_path(data_dir: str, name: str) -> str:
    """Stream path of a raw table stored as ``<name>.parquet`` (a file or a folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(
    spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream with a declared schema, files taken in arrival (modification) order."""
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_paths(data_dir: str, names: Sequence[str], paths: dict[str, str] | None) -> dict[str, str]:
    paths = dict(paths or {})
    return {n: paths.get(n, table_stream_path(data_dir, n)) for n in names}


def write_batch(df: DataFrame, root: str, batch_id: int, partition_cols: Sequence[str] = ()) -> None:
    """Write one micro-batch into its own folder; a replayed batch overwrites it."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def write_batch_by_day(df: DataFrame, root: str, batch_id: int, day_col: str) -> None:
    """Write one micro-batch as ``root/<day>=D/batch_id=N`` folders; a replayed batch
    replaces exactly its own folders (dynamic partition overwrite)."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col, "batch_id")
        .parquet(root)
    )


def days_in(df: DataFrame, day_col: str) -> list:
    """The distinct days of a micro-batch (a handful: a batch spans its lateness window)."""
    return [r[0] for r in df.select(day_col).distinct().collect() if r[0] is not None]


def read_batch_days(
    spark: SparkSession, root: str, ddl: str, day_col: str, days: Sequence, before: int | None = None
) -> DataFrame | None:
    """Rows stored for the given days only (their folders are listed, nothing else),
    optionally only from batches before ``before``; None when none exist."""
    paths = [f"{root.rstrip('/')}/{day_col}={d.isoformat()}" for d in days]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return None
    df = spark.read.schema(ddl + ", batch_id bigint").option("basePath", root).parquet(*paths)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def read_batches(spark: SparkSession, root: str, ddl: str, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (all, or those before ``before``); None if none yet."""
    if not path_exists(spark, root):
        return None
    df = spark.read.schema(ddl + ", batch_id bigint").option("basePath", root).parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def newest_version(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v", "batch_id")


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress is kept in ``checkpoint``: calling again with the same checkpoint only
    processes input that arrived since, which is also how a stopped job resumes.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    query = writer.foreachBatch(batch_fn).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def column_list(ddl: str) -> list[str]:
    return schemas.column_names(ddl)
