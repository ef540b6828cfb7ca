"""Reading raw tables and storing day-partitioned tables repeatably."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sightline.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """A raw input table read with its declared schema (never inferred)."""
    ddl = schema or schemas.RAW_TABLES[name]
    return spark.read.schema(ddl).parquet(table_path(data_dir, name))


def read_typed(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Files of any supported format (parquet, orc, json lines, csv) read with a declared
    schema. Readers do not enforce NOT NULL; check required fields with :func:`write_checked`."""
    if fmt not in ("parquet", "orc", "json", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    reader = spark.read.schema(ddl).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", options.pop("header", "true"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def missing_fields(fields: Sequence[str]) -> Column:
    """Array of the names of ``fields`` (dotted paths allowed) that are NULL on the row."""
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def write_day(df: DataFrame, root: str, day_col: str, day: dt.date) -> None:
    """Replace the partition of ``day`` with ``df``'s rows (all of which belong to it).

    Writing straight into the partition folder overwrites that folder only; an empty
    ``df`` leaves the partition empty, and the day value comes from the path, so a
    stored row's day always equals the day it was written for.
    """
    rows = df.drop(day_col).hint("rebalance")
    rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{day_col}={day.isoformat()}")


def write_days(df: DataFrame, root: str, day_col: str, days: Iterable[dt.date], rebalance: bool = True) -> None:
    """Replace the partitions of ``days`` with ``df``'s rows; other partitions are untouched.

    Dynamic partition overwrite replaces every day that has rows. Days of ``days``
    without rows are then written empty, so a day whose input vanished ends up empty.
    The set of written days is observed during the same write (at most one value
    per day), so ``df`` is computed once. A rebalance on the day lets adaptive
    execution size the files of each day and split a very large day, instead of
    every task writing a small file into every day. Rows read from a table stored that way
    are already sorted out by day and need no ``rebalance``.
    """
    wanted = set(days)
    seen = Observation(f"days_{uuid.uuid4().hex}")
    rows = df.where(F.col(day_col).isin(sorted(wanted)))
    rows = rows.hint("rebalance", day_col) if rebalance else rows
    observed = rows.observe(seen, F.collect_set(day_col).alias("days"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(root)
    )
    written = set(seen.get.get("days") or [])
    spark = df.sparkSession
    _mark_committed(spark, [f"{root.rstrip('/')}/{day_col}={day.isoformat()}" for day in sorted(written)])
    empty = spark.createDataFrame([], df.drop(day_col).schema)
    for day in sorted(wanted - written):
        empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{day_col}={day.isoformat()}")


#: Partition column of a checked table, and its values for rows with and without every required field.
CHECKED, COMPLETE, QUARANTINED = "checked", "complete", "quarantined"


def write_checked(df: DataFrame, required: Sequence[str], root: str, day_col: str) -> None:
    """Store a loaded table by day, rows that miss a required field apart from the others.

    Both go below ``root`` in one write, which reads the input once: complete rows to ``checked=complete``,
    the rest to ``checked=quarantined`` with the names of their missing fields in ``missing_fields``. Loading
    a day again replaces what either holds for that day, also with nothing; other days stay.
    """
    spark = df.sparkSession
    before = {kind: stored_days(spark, f"{root}/{CHECKED}={kind}", day_col) for kind in (COMPLETE, QUARANTINED)}
    missing = missing_fields(required)
    rows = df.withColumn("missing_fields", F.when(F.size(missing) > 0, missing))
    rows = rows.withColumn(CHECKED, F.when(F.col("missing_fields").isNull(), COMPLETE).otherwise(QUARANTINED))
    seen = Observation(f"checked_{uuid.uuid4().hex}")
    rows = rows.observe(seen, *[
        F.collect_set(F.when(F.col(CHECKED) == kind, F.col(day_col))).alias(kind) for kind in before  # one value per day
    ])
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(CHECKED, day_col).parquet(root)
    now = {kind: set(seen.get[kind] or []) for kind in before}
    empty = spark.createDataFrame([], rows.drop(CHECKED).schema)
    for kind, days in before.items():
        for day in sorted((days & set().union(*now.values())) - now[kind]):
            write_day(empty, f"{root}/{CHECKED}={kind}", day_col, day)


def read_checked(spark: SparkSession, root: str, ddl: str, kind: str = COMPLETE) -> DataFrame:
    """Complete or quarantined rows of a table stored by :func:`write_checked`, columns in schema order."""
    folder = f"{root}/{CHECKED}={kind}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).option("basePath", folder).parquet(folder).select(*schemas.column_names(ddl))


def _mark_committed(spark: SparkSession, folders: Iterable[str]) -> None:
    """Leave a ``_SUCCESS`` marker in partition folders whose write has committed, as a
    single-day write does, so day-by-day jobs can continue from days written in bulk."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        marker.getFileSystem(conf).create(marker, True).close()


def read_days(
    spark: SparkSession,
    root: str,
    ddl: str,
    day_col: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """A stored day-partitioned table read with its schema, columns in schema order.

    The day filter prunes partitions. A single day is read straight from its folder,
    so a day-by-day job does not list the whole table every day. Works for tables
    with no rows at all.
    """
    names = schemas.column_names(ddl)
    if start is not None and start == end:
        folder = f"{root.rstrip('/')}/{day_col}={start.isoformat()}"
        if not path_exists(spark, folder):
            return spark.createDataFrame([], ddl).select(*names)
        payload = ", ".join(part for part in _split_ddl(ddl) if part.split(" ")[0] != day_col)
        one = spark.read.schema(payload).parquet(folder).withColumn(day_col, F.lit(start))
        return one.select(*names)
    df = spark.read.schema(ddl).option("basePath", root).parquet(root)
    if start is not None:
        df = df.where(F.col(day_col) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(day_col) <= F.lit(end))
    return df.select(*names)


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, token = [], 0, ""
    for ch in ddl + ",":
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(token.strip())
            token = ""
        else:
            token += ch
    return parts


def stored_days(spark: SparkSession, root: str, day_col: str, committed_only: bool = False) -> set[dt.date]:
    """Days that have a partition folder below ``root`` (metadata only, no data read).

    With ``committed_only``, only folders written by :func:`write_day` whose write
    committed (they hold a ``_SUCCESS`` marker) count, so a day whose writer died
    half way is treated as not stored.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return set()
    out = set()
    prefix = f"{day_col}="
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and not name.endswith("=__HIVE_DEFAULT_PARTITION__"):
            if committed_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            out.add(dt.date.fromisoformat(name[len(prefix):]))
    return out


def is_stored(spark: SparkSession, root: str, day_col: str, day: dt.date) -> bool:
    """Whether ``day`` is stored and committed below ``root``, looking at that partition only."""
    return path_exists(spark, f"{root.rstrip('/')}/{day_col}={day.isoformat()}/_SUCCESS")


def day_span(df: DataFrame, day: Column) -> tuple[dt.date, dt.date]:
    """First and last day of a table (one small aggregate)."""
    row = df.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the input has no rows, so it has no date range")
    return row["lo"], row["hi"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (metadata only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
