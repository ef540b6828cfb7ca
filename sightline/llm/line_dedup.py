"""Boilerplate lines: lines that occur on many distinct sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.storage import read_table, stored

#: A line on this many distinct sites is boilerplate.
SITES = 10
#: log2 of a sketch's registers: a standard error of 1.04 / sqrt(2 ** 10), 3.3 %.
SKETCH_BITS = 10
#: Estimates within this share of the threshold (six standard errors) are counted exactly.
MARGIN = 0.2


def line_hash(line: Column) -> Column:
    """Hash of a line without its outer blanks; null for lines without a word."""
    inner = F.btrim(line, F.lit(" \t\x0b\x0c\r"))
    return F.when(inner != "", F.xxhash64(inner))


def boilerplate_lines(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """Hashes ``line`` of the lines that occur on at least ``sites`` distinct values of ``source``.

    Sites are counted by HyperLogLog sketches that merge before the shuffle, so a line that a third
    of all documents share is a small sketch per task. Lines whose estimate is close to the threshold
    are counted exactly, in two aggregations, each with a partial one before its shuffle.
    """
    own = F.array_distinct(F.transform(F.split("text", "\n"), line_hash))
    lines = docs.where("source is not null").select("source", F.explode(own).alias("line")).where("line is not null")
    seen = lines.groupBy("line").agg(F.hll_sketch_agg("source", F.lit(SKETCH_BITS)).alias("sketch"), F.count("*").alias("n"))
    seen = seen.where(F.col("n") >= sites).select("line", F.hll_sketch_estimate("sketch").alias("spread"))
    seen = stored(seen.where(F.col("spread") >= sites * (1 - MARGIN)), "line-spread")
    close = seen.where(F.col("spread") <= sites * (1 + MARGIN)).select("line")
    exact = lines.join(close, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("spread"))
    clear = seen.where(F.col("spread") > sites * (1 + MARGIN)).select("line")
    return clear.union(exact.where(F.col("spread") >= sites).select("line"))


def drop_boilerplate(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``_removed``: how many were cut.

    Other lines keep their order and blanks. Null texts stay null; documents without a source lose
    boilerplate lines but count for no site. All other columns are kept.
    """
    rows = docs.select(F.xxhash64("text").alias("_text"), F.struct("*").alias("_row"))
    hashed = docs.select(F.xxhash64("text").alias("_text"), F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_hash))).alias("line"))
    common = stored(boilerplate_lines(docs, sites), "boilerplate")
    cut = hashed.join(common, "line").distinct().groupBy("_text").agg(F.collect_set("line").alias("_cut"))
    lines = F.split("_row.text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_cut", line_hash(line)), F.lit(False)))
    rows = rows.join(cut, "_text", "left").withColumn("_kept", F.when(F.col("_cut").isNotNull(), kept))
    text = F.when(F.col("_kept").isNull(), F.col("_row.text")).otherwise(F.array_join("_kept", "\n"))
    removed = F.when(F.col("_kept").isNull(), 0).otherwise(F.size(lines) - F.size("_kept"))
    columns = [text.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns if c != "_removed"]
    return rows.select(*columns, removed.alias("_removed"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).withColumnRenamed("_removed", "n_removed_lines")
