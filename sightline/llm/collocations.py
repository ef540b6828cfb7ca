"""Phrases whose words occur together far more often than apart, by language."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.storage import read_table, stored
from sightline.llm.words import SLICE_BYTES, byte_codes, mix64

#: Words are runs of anything but spaces and tabs within a piece; these characters end a piece.
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
CODES = byte_codes(b"\x20\x09" + PIECE_ENDS)
ENDS = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
LONGEST = 3

#: Phrases summarised at once in a task.
SUMMARISED = 1 << 22
#: Phrases named at once in a task.
NAMED = 1 << 16
#: Text bytes whose phrases one hash partition holds.
PARTITION_BYTES = 8 << 20
#: The filter of frequent phrases has at most so many bits (32 MB), whatever the corpus.
FILTER_BITS = 28


@dataclass
class Phrases:
    """All phrases of 1 to ``LONGEST`` words of some texts, as hashes that depend on the language too."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    by_size: list[tuple[np.ndarray, np.ndarray]]
    """For every size: the phrases' hashes and the index of their first word."""


def phrases_of(texts: pa.Array, languages: np.ndarray) -> Iterator[Phrases]:
    """Phrases of a string column without nulls, about ``SLICE_BYTES`` of text at a time."""
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if n == 0:
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = min(n, max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1))
        text = data[offsets[at] : offsets[end]]
        if len(text):
            yield _phrases(text, offsets[at : end + 1] - offsets[at], languages[at:end], at)
        at = end


def _phrases(text: np.ndarray, bounds: np.ndarray, languages: np.ndarray, first_row: int) -> Phrases:
    coded = CODES[text]
    inside = coded != 0
    first, last = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[first], closes[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(text) - 1, STEP)]))
    total = np.concatenate([[np.uint64(0)], np.cumsum(coded * up, dtype=np.uint64)])
    down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(text) - 1, BACK)]))
    words = mix64((total[ends] - total[starts]) * down[starts])
    row = np.searchsorted(bounds, starts, side="right") - 1
    piece = np.cumsum(ENDS[text])[starts] + row  # grows from piece to piece and from row to row
    hashes, at, by_size = mix64(languages[row] + words), np.arange(len(starts)), []
    for size in range(1, LONGEST + 1):
        by_size.append((hashes, at))
        follows = at + size < len(starts)
        follows[follows] = piece[at[follows] + size] == piece[at[follows]]
        at = at[follows]
        hashes = mix64(hashes[follows] * STEP + words[at + size])
    return Phrases(text, starts, ends, row + first_row, by_size)


def _counted(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate(hashes), return_inverse=True)
    return keys, np.bincount(where, np.concatenate(counts)).astype(np.int64)


def _summaries(partition_bits: int):
    """One summary per hash partition for every few million phrases. It has room for all of them, so it is exact."""

    def flush(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        partition = (keys >> np.uint64(64 - partition_bits)).astype(np.int64) if partition_bits else np.zeros(len(keys), np.int64)
        cuts = np.flatnonzero(np.diff(partition, prepend=-1))
        ranges = list(zip(cuts, [*cuts[1:], len(keys)], strict=True))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(partition[cuts]),
                pa.array([int(counts[a:b].sum()) for a, b in ranges], pa.int64()),
                pa.array([keys[a:b].tobytes() for a, b in ranges], pa.binary()),
                pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in ranges], pa.binary()),
            ],
            ["partition", "mass", "phrases", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in phrases_of(batch.column("text"), batch.column("key").to_numpy().view(np.uint64)):
                held += [hashes for hashes, _ in found.by_size]
                size += sum(len(hashes) for hashes, _ in found.by_size)
                if size >= SUMMARISED:
                    yield flush(held)
                    held, size = [], 0
        if size:
            yield flush(held)

    return run


def merge_summaries(
    summaries: Iterator[tuple[np.ndarray, np.ndarray]], capacity: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys, counters and the most that a counter may be too low, of merged Misra-Gries summaries.

    At most ``capacity`` counters remain. When there are more, the largest one that has no room is
    subtracted from all, which takes as much from at least ``capacity + 1`` counters; so a key loses less
    than the number of all items divided by ``capacity``, and only keys below that can vanish.
    """
    keys, counts, lost = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    waiting, size = [], 0

    def merge():
        nonlocal keys, counts, lost, waiting, size
        keys, counts = _counted([keys, *[k for k, _ in waiting]], [counts, *[c for _, c in waiting]])
        waiting, size = [], 0
        if len(keys) > capacity:
            least = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            lost += least
            keys, counts = keys[counts > least], counts[counts > least] - least

    for summary in summaries:
        waiting.append(summary)
        size += len(summary[0])
        if size > capacity:
            merge()
    if waiting:
        merge()
    return keys, counts, lost


def _frequent(min_count: int, partition_bits: int, filter_bits: int):
    """The slice of the filter that belongs to a hash partition: a bit for every phrase that may be frequent."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        capacity = int(rows["mass"].sum()) // min_count + 1
        summaries = (
            (np.frombuffer(k, np.uint64), np.frombuffer(c, np.uint32).astype(np.int64))
            for k, c in zip(rows["phrases"], rows["counts"], strict=True)
        )
        keys, counts, lost = merge_summaries(summaries, capacity)
        keys = keys[counts + lost >= min_count]
        cells = np.zeros(1 << (filter_bits - partition_bits), bool)
        cells[(keys >> np.uint64(64 - filter_bits)).astype(np.int64) & (len(cells) - 1)] = True
        return pd.DataFrame({"partition": rows["partition"].iloc[:1], "cells": [np.packbits(cells).tobytes()]})

    return run


def _exact(wanted, filter_bits: int):
    """Counts of the phrases that pass the filter, and of all words (as the phrase of no words)."""
    schema = pa.schema({"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()})

    def flush(names: dict[int, tuple], hashes: list[np.ndarray], totals: dict[str, int]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
        columns = list(zip(*map(names.__getitem__, keys.tolist()), strict=True)) or [(), (), ()]
        columns = [[*column, *more] for column, more in zip(columns, (totals, [""] * len(totals), [0] * len(totals)), strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip([*columns, [*counts.tolist(), *totals.values()]], schema.types, strict=True)], schema=schema
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted.value, np.uint8)
        names, held, totals = {}, [], {}
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for found in phrases_of(batch.column("text"), batch.column("key").to_numpy().view(np.uint64)):
                lower = found.text.tobytes().lower()
                for row, n in zip(*(a.tolist() for a in np.unique(found.row, return_counts=True)), strict=True):
                    totals[languages[row]] = totals.get(languages[row], 0) + n
                for size, (hashes, at) in enumerate(found.by_size, 1):
                    cell = hashes >> np.uint64(64 - filter_bits)
                    passed = (bits[(cell >> np.uint64(3)).astype(np.int64)] << (cell & np.uint64(7)).astype(np.uint8)) & 128 != 0
                    hashes, at = hashes[passed], at[passed]
                    held.append(hashes)
                    keys, first = np.unique(hashes, return_index=True)
                    for key, i in zip(keys.tolist(), at[first].tolist(), strict=True):
                        if key not in names:
                            words = (lower[found.starts[k] : found.ends[k]] for k in range(i, i + size))
                            names[key] = (languages[found.row[i]], b" ".join(words).decode("utf-8", "replace"), size)
                if len(names) >= NAMED or sum(map(len, held)) >= SUMMARISED:
                    yield flush(names, held, totals)
                    names, held, totals = {}, [], {}
        if held or totals:
            yield flush(names, held, totals)

    return run


def frequent_phrases(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, size, n``: exact counts of all phrases of up to three words that occur
    ``min_count`` times or more in their language, and of all its words under the phrase of size 0.

    Two passes over the text:

    1. Tasks summarise the phrases by hash partition. The Misra-Gries summaries of a partition are merged with
       more counters than its phrases divided by ``min_count``, so every frequent phrase keeps one.
    2. Phrases that pass a filter of those are counted exactly. The filter has a fixed greatest size;
       in a very large corpus more rare phrases pass it and are dropped after counting.
    """
    spark = docs.sparkSession
    rows = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    rows = rows.withColumn("key", F.xxhash64("lang"))
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    partition_bits = max(0, math.ceil(math.log2(max(size, 1) / PARTITION_BYTES)))
    filter_bits = min(FILTER_BITS, max(partition_bits + 3, 16, math.ceil(math.log2(max(size, 1) / 4))))
    partition_bits = min(partition_bits, filter_bits - 3)
    summaries = rows.select("key", "text").mapInArrow(
        _summaries(partition_bits), "partition bigint, mass bigint, phrases binary, counts binary"
    )
    slices = summaries.groupBy("partition").applyInPandas(
        _frequent(min_count, partition_bits, filter_bits), "partition bigint, cells binary"
    )
    wanted = np.zeros((1 << partition_bits, 1 << (filter_bits - partition_bits - 3)), np.uint8)
    for partition, cells in slices.collect():  # 32 MB at most in all
        wanted[partition] = np.frombuffer(cells, np.uint8)
    counted = rows.mapInArrow(
        _exact(spark.sparkContext.broadcast(wanted.tobytes()), filter_bits), "lang string, phrase string, size int, n bigint"
    )
    counted = counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= min_count) | (F.col("size") == 0))


def _words(start: Column, end: Column) -> Column:
    """Words ``start`` to ``end`` (exclusive) of a phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), start + 1, end - start), " ")


def collocations(docs: DataFrame, min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and those into words at spaces and
    tabs. Candidates are phrases of two or three words that occur ``a >= min_count`` times. Cutting one
    in two gives parts that occur ``l`` and ``r`` times and the score floor(1000000 * a * a / (l * r)); its lowest
    cut counts, the first of equal ones. A candidate inside a longer one is dropped when that occurs at least
    ``covered`` percent as often. ``n`` is the number of words in the language.

    Null texts are empty, and null languages are ``und``. Repeated rows count each time. Ties in rank go to
    the greater ``a``, then the smaller phrase by its bytes. An empty table gives no rows; other columns are ignored.
    """
    counts = stored(frequent_phrases(docs, min_count), "phrase-counts")
    known = counts.where("size between 1 and 2").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", _words(F.lit(0), F.col("k")).alias("left"), _words(F.col("k"), F.col("size")).alias("right")
    )
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr("(cast(a as decimal(16,0)) * a * 1000000) div (cast(l as decimal(18,0)) * r)"))
        .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.explode(F.array(_words(F.lit(0), F.lit(2)), _words(F.lit(1), F.lit(3)))).alias("phrase")
    longer = phrases.where("size = 3").select("lang", "a", inner).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        (F.col("size") == LONGEST) | F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The leading phrases of every language in the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
