"""Reading the text tables and storing intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sightline.session import new_run_folder
from sightline.sources.tables import table_path


#: Folders that :func:`stored` made in this process, by the table that reads them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, with its lineage
    cut, and still readable after any executor is lost."""
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` returned, once nothing will read them again."""
    path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within it, shuffle files are deleted once the table they served is written, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
