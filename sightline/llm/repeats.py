"""Removal of long byte strings that occur more than once in a corpus, by local suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.storage import discard, read_table, stored
from sightline.llm.suffix_array import suffix_array
from sightline.llm.words import SLICE_BYTES, mix64

#: The anchor of a string is the least eight-byte run that starts in its first so many bytes.
REACH = 128
#: Text whose suffixes are sorted at once.
SORTED_BYTES = 16 << 20

STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
CODES = mix64(np.arange(1, 257, dtype=np.uint64))

STRETCHES = "anchor bigint, stretch bigint, copies int, places array<struct<doc:bigint, at:int, starts:int>>"


class Prefixes:
    """Hashes of any range of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        up, self.down = np.full(n, STEP), np.full(n, BACK)
        up[0] = self.down[0] = 1
        np.multiply.accumulate(up, out=up)
        np.multiply.accumulate(self.down, out=self.down)
        self.total = np.zeros(n, np.uint64)
        np.cumsum(CODES[data] * up[:-1], out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.total[end] - self.total[start]) * self.down[start])


def slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and end row, bytes and row bounds of consecutive rows of column ``text`` (without nulls)."""
    texts = batch.column("text").cast(pa.large_string())
    n = len(texts)
    if n == 0:
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = min(n, max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1))
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


@dataclass
class Stretches:
    """Runs of consecutive string starts with one anchor, and what follows the last run of each text."""

    doc: np.ndarray
    at: np.ndarray
    """Place of the first start in its text."""
    starts: np.ndarray
    """Number of starts, 0 for the rest of a text."""
    symbol: np.ndarray
    """Hash of the bytes up to the next run."""
    anchor: np.ndarray
    """Hash of the bytes from the anchor on that all strings of the run hold."""
    stretch: np.ndarray
    """Hash of the bytes of all strings of the run."""


def find_stretches(docs: np.ndarray, data: np.ndarray, bounds: np.ndarray, length: int) -> Stretches | None:
    """Stretches of all texts that have at least ``length`` bytes."""
    sizes = np.diff(bounds)
    long = np.flatnonzero(sizes >= length)
    if not len(long):
        return None
    grams = np.zeros(len(data), np.uint64)
    for k in range(8):
        grams[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
    least = (mix64(grams) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < REACH:  # the least of twice as many runs each time; of equal ones the first
        least[: len(data) - width] = np.minimum(least[: len(data) - width], least[width:])
        width *= 2
    counts = sizes[long] - length + 1
    row = np.repeat(long, counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = bounds[row] + at
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    starts = np.diff(np.append(first, len(start)))
    row, at, start, anchor = row[first], at[first], start[first], anchor[first]
    hashes = Prefixes(data)
    common = length - REACH + 1
    found = Stretches(
        docs[row], at, starts, hashes.of(start, start + starts), hashes.of(anchor, anchor + common),
        hashes.of(start, start + starts + length - 1),
    )
    rest = bounds[long + 1] - length + 1
    tail = Stretches(
        docs[long], rest - bounds[long], np.zeros(len(long), np.int64), hashes.of(rest, rest + length - 1),
        np.zeros(len(long), np.uint64), np.zeros(len(long), np.uint64),
    )
    order = np.argsort(np.concatenate([start, rest]), kind="stable")
    columns = ("doc", "at", "starts", "symbol", "anchor", "stretch")
    return Stretches(*(np.concatenate([getattr(found, c), getattr(tail, c)])[order] for c in columns))


def equal_neighbours(order: np.ndarray, symbol: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For every suffix but the first: are all strings of its first run also those of the suffix before it?"""
    left, right = order[:-1].copy(), order[1:].copy()
    missing = starts[right] + length - 1
    width = np.where(starts > 0, starts, length - 1)
    equal = np.zeros(len(right), bool)
    open_ = np.flatnonzero((starts[right] > 0) & (starts[left] > 0))
    left, right, missing = left[open_], right[open_], missing[open_]
    while len(open_):
        same = symbol[left] == symbol[right]
        missing = missing - width[right]
        equal[open_[same & (missing <= 0)]] = True
        go = same & (missing > 0)
        open_, left, right, missing = open_[go], left[go] + 1, right[go] + 1, missing[go]
    return equal


def _grouped(parts: list[Stretches], length: int) -> pa.RecordBatch:
    """One row per distinct stretch of a block of texts, with all its places."""
    whole = {c: np.concatenate([getattr(p, c) for p in parts]) for c in parts[0].__dataclass_fields__}
    order = suffix_array(np.unique(whole["symbol"], return_inverse=True)[1])
    fresh = np.concatenate([[True], ~equal_neighbours(order, whole["symbol"], whole["starts"], length)])
    run = whole["starts"][order] > 0
    order, fresh = order[run], fresh[run]
    heads = np.flatnonzero(fresh)
    copies = np.diff(np.append(heads, len(order)))
    places = pa.StructArray.from_arrays(
        [pa.array(whole["doc"][order]), pa.array(whole["at"][order], pa.int32()), pa.array(whole["starts"][order], pa.int32())],
        ["doc", "at", "starts"],
    )
    return pa.RecordBatch.from_arrays(
        [
            pa.array(whole["anchor"][order[heads]].view(np.int64)),
            pa.array(whole["stretch"][order[heads]].view(np.int64)),
            pa.array(copies, pa.int32()),
            pa.ListArray.from_arrays(pa.array(np.append(heads, len(order)), pa.int32()), places),
        ],
        ["anchor", "stretch", "copies", "places"],
    )


def _stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for first, end, data, bounds in slices(batch):
                found = find_stretches(docs[first:end], data, bounds, length)
                if found is not None:
                    held.append(found)
                    size += len(data)
                if size >= SORTED_BYTES:
                    yield _grouped(held, length)
                    held, size = [], 0
        if held:
            yield _grouped(held, length)

    return run


def _strings(length: int):
    """Hash and place of every string that starts in the listed stretches of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, places = batch.column("doc").to_numpy(), batch.column("places")
            for first, end, data, bounds in slices(batch):
                held = places.slice(first, end - first)
                row = np.repeat(np.arange(end - first), held.value_lengths().to_numpy())
                at, starts, weight = (held.flatten().field(k).to_numpy() for k in range(3))
                number = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
                row, weight, at = np.repeat(row, starts), np.repeat(weight, starts), np.repeat(at, starts) + number
                start = bounds[row] + at
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(Prefixes(data).of(start, start + length).view(np.int64)),
                        pa.array(docs[first:end][row]), pa.array(at, pa.int32()), pa.array(weight, pa.int32()),
                    ],
                    ["string", "doc", "at", "weight"],
                )

    return run


def merged(spans: np.ndarray) -> np.ndarray:
    """Disjoint ascending ranges that cover the same places as ``spans`` (rows of start and end)."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    head = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[head, 0], reach[np.append(np.flatnonzero(head)[1:] - 1, len(spans) - 1)]], axis=1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    removed_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            rows, removed, kept = batch.slice(at, 512), [], []
            spans = rows.column("spans")
            for text, listed in zip(rows.column("text"), spans, strict=True):
                data = text.as_buffer() if text.is_valid else b""
                data = memoryview(data)
                ranges = np.zeros((0, 2), np.int64)
                if listed.is_valid and len(listed):
                    ranges = merged(np.stack([listed.values.field(k).to_numpy() for k in range(2)], axis=1))
                edges = [0, *ranges.reshape(-1).tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in ranges.tolist()])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(removed, removed_type), pa.array(kept, pa.binary())],
                ["doc_id", "removed", "kept"],
            )


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, removed, kept`` per document: its bytes without every string of ``length`` bytes that
    starts anywhere else too, in the same text or another.

    ``removed`` lists disjoint byte ranges, ``kept`` the bytes that remain (a range may cut a character of
    several bytes). Repeats are judged on the input; matches never cross documents.

    1. Tasks cut their texts into stretches: runs of string starts that share an anchor, which depends only
       on the string. The suffix array of a block of texts puts equal stretches side by side, so that
       each goes on once with all its places.
    2. Stretches are counted over all blocks. The strings of one that occurs twice or more are repeats. A
       string can also repeat between different stretches with one anchor, at the ends of a shared passage.
       Only there, strings are counted one by one.

    Strings of different blocks are compared by 64-bit hashes. Null texts are empty. Repeated rows are
    repeats of each other. An empty table gives no rows, and other columns are ignored.
    """
    if length < 2 * REACH:
        raise ValueError(f"strings must have at least {2 * REACH} bytes")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    enough = F.coalesce(F.octet_length("text"), F.lit(0)) >= length
    long, short = texts.where(enough), texts.where(~enough)
    stretches = stored(long.select("doc", "text").mapInArrow(_stretches(length), STRETCHES), "repeat-stretches")

    several = F.min("stretch") != F.max("stretch")
    anchors = stretches.groupBy("anchor").agg(F.sum("copies").alias("n"), several.alias("several")).where("n > 1")
    same = Window.partitionBy("anchor", "stretch")  # at most one row per block
    found = stretches.join(anchors.select("anchor", "several"), "anchor").select(
        "places", "several", F.sum("copies").over(same).alias("copies"),
        F.row_number().over(same.orderBy(F.col("places")[0])).alias("number"),
    )
    found = stored(found.where("several or copies > 1"), "repeat-candidates")
    discard(stretches)

    place = F.col("places")[0]
    single = found.where("several and number = 1").select(
        place["doc"].alias("doc"), place["at"].alias("at"), place["starts"].alias("starts"),
        F.least("copies", F.lit(2)).cast("int").alias("weight"),
    )
    single = single.groupBy("doc").agg(F.collect_list(F.struct("at", "starts", "weight")).alias("places"))
    strings = long.join(single, "doc").mapInArrow(  # the shuffle of the texts serves the last join too
        _strings(length), "string bigint, doc bigint, at int, weight int"
    )
    often = strings.groupBy("string").agg(F.sum("weight").alias("n")).where("n > 1")
    at_ends = strings.where("weight = 1").join(often, "string").select("doc", "at", F.lit(1).alias("starts"))

    spans = found.where("copies > 1").select(F.inline("places")).union(at_ends)
    span = F.struct("at", (F.col("at") + F.col("starts") + length - 1).alias("end"))
    spans = spans.groupBy("doc").agg(F.collect_list(span).alias("spans"))
    cut = long.join(spans, "doc", "left").select("doc_id", "text", "spans")
    return cut.unionByName(short.select("doc_id", "text"), allowMissingColumns=True).mapInArrow(
        _cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, removed array<struct<start:int, end:int>>, kept binary"
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what remains."""
    cut = without_repeats(read_table(spark, sf_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + size).cast("bigint").alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
