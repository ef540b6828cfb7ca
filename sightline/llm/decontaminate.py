"""Benchmark passages in documents, found by a prefix-filtered containment join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.storage import read_table, stored
from sightline.llm.words import ALPHANUMERIC, hash_words, shingle_hashes

#: log2 of the number of cells that word frequencies are counted in, and of the bits in the
#: filter of prefix words. Both are the same size for any data; collisions cost time, not results.
COUNT_BITS, FILTER_BITS = 16, 20

FOUND = (
    "doc_id bigint, text_hash bigint, n_words bigint, "
    "seeds array<struct<word: bigint, at: int, size: int, around: array<bigint>>>"
)


def _cell(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for part in hash_words(batch.column("text"), ALPHANUMERIC):
            seen += np.bincount(_cell(part.hashes, COUNT_BITS), minlength=len(seen))
    cells = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(seen[cells])], ["cell", "n"])


def _item_windows(window: int, common: np.ndarray):
    """Each item's windows with their prefix: the rarest word and its place in the window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column("item_id").to_pylist(), []
            for part in hash_words(batch.column("text"), ALPHANUMERIC):
                for i in range(part.rows):
                    own = part.hashes[part.first[i] : part.first[i + 1]]
                    size = min(window, len(own))
                    counts = common[_cell(own, COUNT_BITS)]
                    for at, key in enumerate(shingle_hashes(own, size).view(np.int64).tolist() if size else []):
                        rare = int(np.argmin(counts[at : at + size]))
                        out.append((ids[part.row + i], key, size, rare, int(own[at + rare].view(np.int64))))
            columns = zip(*out, strict=True) if out else [[]] * 5
            types = [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["item_id", "window_hash", "size", "place", "word"],
            )

    return run


def _seeds(wanted: np.ndarray, sizes: list[int]):
    """Every document word that may be a prefix word, with the hashes of the windows around it.

    ``around[p]`` is the window in which the word has place ``p``; it is null where that
    window would leave the document.
    """

    def around(part, at: np.ndarray, size: int) -> pa.Array:
        windows = shingle_hashes(part.hashes, size).view(np.int64)
        doc = np.searchsorted(part.first, at, side="right") - 1
        starts = at[:, None] - np.arange(size)
        fits = (starts >= part.first[doc][:, None]) & (starts + size <= part.first[doc + 1][:, None])
        values = windows[np.clip(starts, 0, max(len(windows) - 1, 0))] if len(windows) else np.zeros_like(starts)
        flat = pa.array(values.ravel(), mask=~fits.ravel())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), flat)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hash_words(batch.column("text"), ALPHANUMERIC):
                at = np.flatnonzero(wanted[_cell(part.hashes, FILTER_BITS)])
                doc = np.searchsorted(part.first, at, side="right") - 1
                order = np.argsort(np.tile(doc, len(sizes)), kind="stable")
                seeds = pa.StructArray.from_arrays(
                    [
                        pa.array(np.tile(part.hashes[at].view(np.int64), len(sizes))),
                        pa.array(np.tile(at - part.first[doc], len(sizes)), pa.int32()),
                        pa.array(np.repeat(sizes, len(at)), pa.int32()),
                        pa.concat_arrays([around(part, at, size) for size in sizes] or [pa.array([], pa.list_(pa.int64()))]),
                    ],
                    ["word", "at", "size", "around"],
                ).take(pa.array(order))
                bounds = np.searchsorted(doc, np.arange(part.rows + 1)) * len(sizes)
                rows = batch.slice(part.row, part.rows)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_hash"), pa.array(np.diff(part.first)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), seeds)],
                    ["doc_id", "text_hash", "n_words", "seeds"],
                )

    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_hash, n_words, n_hit, items`` (sorted ids of the items found).

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased. An item is
    found where ``window`` of its consecutive words (all of them, if it has fewer) occur in the
    document; the document's words inside any such occurrence are hit.

    Every item window is represented by its rarest word over the documents. Document words that
    pass a fixed-size filter of those words are joined with them, and a match counts if the whole
    window around the word, at the place the word has in the item's window, is equal (64-bit hashes
    of the windows) and lies inside the document.

    Null texts have no words; items without words are never found. Items with a null ``item_id``
    hit words but are not listed. Repeated rows are judged alike; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    common = np.zeros(1 << COUNT_BITS, np.int64)
    counts = rows.select("text").mapInArrow(_count_words, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    for cell, n in counts.collect():
        common[cell] = n
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = stored(
        items.mapInArrow(
            _item_windows(window, common), "item_id string, window_hash bigint, size int, place int, word bigint"
        ),
        "benchmark-windows",
    )
    wanted = np.zeros(1 << FILTER_BITS, bool)
    cells = windows.select(F.shiftrightunsigned("word", 64 - FILTER_BITS).alias("cell")).distinct()
    for (cell,) in cells.collect():
        wanted[cell] = True
    sizes = sorted(size for (size,) in windows.select("size").distinct().collect())
    found = stored(rows.mapInArrow(_seeds(wanted, sizes), FOUND), "benchmark-seeds")

    key = F.struct("doc_id", "text_hash").alias("doc")  # nulls inside a struct are equal to each other
    prefixes = windows.select("word", "size", "place", "window_hash").distinct()
    seeds = found.where(F.size("seeds") > 0).select(key, F.inline("seeds"))
    hits = (
        seeds.join(prefixes, ["word", "size"])
        .where("get(around, place) = window_hash")
        .select("doc", (F.col("at") - F.col("place")).alias("start"), "size", "window_hash")
        .distinct()
    )
    hits = stored(hits, "benchmark-hits")
    earlier = Window.partitionBy("doc").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    reached = F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    covered = hits.select("doc", F.greatest(end - reached, F.lit(0)).alias("new"))
    covered = covered.groupBy("doc").agg(F.sum("new").alias("n_hit"))
    names = windows.where("item_id is not null").select("window_hash", "size", "item_id").distinct()
    listed = (
        hits.select("doc", "window_hash", "size").distinct().join(names, ["window_hash", "size"])
        .groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    judged = covered.join(listed, "doc", "left")
    return found.select("doc_id", "text_hash", "n_words", key).join(judged, "doc", "left").select(
        "doc_id", "text_hash", "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, unchanged."""
    hit = benchmark_overlap(docs, benchmark, window).where("n_hit > 0").select("text_hash").distinct()
    rows = docs.select(F.xxhash64("text").alias("text_hash"), F.struct("*").alias("_row"))
    return rows.join(hit, "text_hash", "left_anti").select("_row.*")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it holds."""
    found = benchmark_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
