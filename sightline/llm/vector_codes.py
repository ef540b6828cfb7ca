"""Product quantisation of vectors in exact integer arithmetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.storage import read_table, stored

#: A component x is coded as floor(SCALE * x).
SCALE = 1024
#: Vectors in a block that shares one box, and in a row of the stored table.
BLOCK, ROW = 32, 4096
LARGEST_LONG = (1 << 63) - 1

PACKED = "ids array<bigint>, labels array<string>, whole binary"
SUMS = "part int, entry int, members bigint, sums array<decimal(38,0)>"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places on a Hilbert curve through the points' bounding box (coarse in many dimensions)."""
    points = points[:, :63].astype(np.float64)
    n, dims = points.shape
    bits = max(1, 63 // max(dims, 1))
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    x = ((points - low) / span * ((1 << bits) - 1)).astype(np.uint64).T.copy()
    for shift in range(bits - 1, 0, -1):  # undo the turns of the curve, from the coarsest cell down
        bit, below = np.uint64(1 << shift), np.uint64((1 << shift) - 1)
        for i in range(dims):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros(n, np.uint64)
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & np.uint64(1 << shift), np.uint64((1 << shift) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros(n, np.uint64)
    for shift in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << np.uint64(1)) | ((x[i] >> np.uint64(shift)) & np.uint64(1))
    return key


class Blocks:
    """Vectors of one part position in Hilbert order, cut into blocks with boxes and sums."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.argsort(hilbert_keys(points), kind="stable")
        self.points = points[self.order]
        self.starts = np.arange(0, len(points), BLOCK)
        self.low = np.minimum.reduceat(self.points, self.starts)
        self.high = np.maximum.reduceat(self.points, self.starts)
        self.sums = np.add.reduceat(self.points, self.starts)

    def shortlists(self, book: np.ndarray) -> np.ndarray:
        """Per block, which entries can be nearest to one of its vectors.

        An entry is out when even the nearest corner of the box is further from it than the whole
        box is from another entry. Ties stay in.
        """
        below, above = self.low[:, None] - book[None], book[None] - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        furthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return nearest <= furthest.min(axis=1)[:, None]

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry (the lowest of equally near ones) and squared distance per vector, in the given order."""
        codes, errors = np.empty(len(self.points), np.int64), np.empty(len(self.points), self.points.dtype)
        for start, fits in zip(self.starts, self.shortlists(book), strict=True):
            entries, block = np.flatnonzero(fits), self.points[start : start + BLOCK]
            distances = ((block[:, None] - book[entries][None]) ** 2).sum(axis=2)
            best = distances.argmin(axis=1)
            places = self.order[start : start + BLOCK]
            codes[places], errors[places] = entries[best], distances[np.arange(len(block)), best]
        return codes, errors

    def sums_by_entry(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the vectors nearest to each entry. A block with one possible entry counts whole."""
        counts, sums = np.zeros(len(book), np.int64), np.zeros(book.shape, self.points.dtype)
        for k, (start, fits) in enumerate(zip(self.starts, self.shortlists(book), strict=True)):
            entries, block = np.flatnonzero(fits), self.points[start : start + BLOCK]
            if len(entries) == 1:
                counts[entries[0]] += len(block)
                sums[entries[0]] += self.sums[k]
                continue
            best = entries[((block[:, None] - book[entries][None]) ** 2).sum(axis=2).argmin(axis=1)]
            np.add.at(counts, best, 1)
            np.add.at(sums, best, block)
        return counts, sums


def scaled(values: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)``, which a double holds exactly."""
    return np.floor(np.asarray(values, np.float64) * SCALE)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROW):
            rows = batch.slice(at, ROW)
            values = scaled(rows.column("embedding").flatten().to_numpy(zero_copy_only=False))
            small = np.abs(values).max(initial=0) < 2.0**31
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([rows.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([rows.column("label").to_pylist()], pa.list_(pa.string())),
                    pa.array([values.astype(np.int32 if small else np.float64).tobytes()]),
                ],
                ["ids", "labels", "whole"],
            )


def _parts(row: dict, books: np.ndarray) -> list[tuple[Blocks, np.ndarray]]:
    """Blocks and codebook per part position, as 64-bit integers where no squared distance can
    overflow, else as Python's."""
    parts, _, size = books.shape
    n = len(row["ids"])
    values = np.frombuffer(row["whole"], np.int32 if len(row["whole"]) == 4 * n * parts * size else np.float64)
    largest = max(np.abs(values.astype(np.float64)).max(), float(np.abs(books).max()))
    if 4 * largest**2 * size * parts < 2.0**62:
        values, books = values.astype(np.int64), books.astype(np.int64)
    else:
        values = np.array([int(x) for x in values], object)
    values = values.reshape(n, parts, size)
    return [(Blocks(values[:, part]), books[part]) for part in range(parts)]


def _entry_sums(books: np.ndarray):
    """Per part position and entry, number and sum of the task's vectors nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, object)
        for batch in batches:
            for row in batch.to_pylist():
                for part, (blocks, book) in enumerate(_parts(row, books)):
                    more, added = blocks.sums_by_entry(book)
                    counts[part] += more
                    sums[part] += added
        parts, entries = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(parts, pa.int32()),
                pa.array(entries, pa.int32()),
                pa.array(counts[parts, entries], pa.int64()),
                pa.array([[Decimal(int(x)) for x in row] for row in sums[parts, entries]], pa.list_(pa.decimal128(38, 0))),
            ],
            ["part", "entry", "members", "sums"],
        )

    return run


def _codes(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [blocks.nearest(book) for blocks, book in _parts(row, books)]
                codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
                errors = sum(errors.astype(object) for _, errors in found)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["ids"], pa.int64()),
                        pa.array(row["labels"], pa.string()),
                        pa.array([code.tobytes().hex() for code in codes]),
                        pa.array([min(int(e), LARGEST_LONG) for e in errors], pa.int64()),
                    ],
                    ["vec_id", "label", "code", "error"],
                )

    return run


def vector_codes(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray | None]:
    """``vec_id, label, code, error`` of every usable row of ``vec_id, embedding, label``, and the codebooks.

    Components are scaled to integers, and each vector is cut into ``parts`` equal parts. The codebook
    of a part position starts from the vectors with the smallest ids and is refined ``rounds`` times:
    parts go to the nearest entry, entries to the floored mean of their parts. ``code`` holds the final
    entries as two hex digits each, ``error`` their summed squared distance (at most the largest long).
    The codebooks are an array by part position, entry and place in the part.

    Vectors are packed into rows of several thousand. In each, a part's vectors lie in blocks along a
    Hilbert curve; a block is compared only with the entries that its box allows. A round sends one
    sum per entry and task through the shuffle, and one per entry to the driver.

    Left out are null vectors, those with a null or non-finite component, and those without the length
    that most vectors have (the greater one, if two are as common). Repeated rows count each time; null
    ids come last, null labels are kept. An empty table gives no rows and no codebooks. Other columns
    are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    limit = float(np.finfo(np.float64).max / SCALE)
    usable = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")
    ).where(F.size("embedding") > 0).where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= limit, F.lit(False))))
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if length is None:
        return usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), None
    if length["n"] % parts:
        raise ValueError(f"vectors of {length['n']} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("embedding") == length["n"])
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    books = np.array([[int(x) for x in scaled(r["embedding"])] for r in first], object)
    books = books.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    packed = stored(usable.mapInArrow(_pack, PACKED), "packed-vectors")
    for _ in range(rounds):
        sums = packed.mapInArrow(_entry_sums(books), SUMS).groupBy("part", "entry").agg(
            F.sum("members").alias("members"), F.array(*[F.sum(F.col("sums")[i]) for i in range(books.shape[2])]).alias("sums")
        )
        for r in sums.collect():  # at most parts * entries rows
            books[r["part"], r["entry"]] = [int(x) // r["members"] for x in r["sums"]]
    return packed.mapInArrow(_codes(books), "vec_id bigint, label string, code string, error bigint"), books


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of their label and a digest of the codebooks."""
    codes, books = vector_codes(read_table(spark, sf_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    numbers = [] if books is None else [str(x) for x in books.reshape(-1)]
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(",".join(numbers).encode()).hexdigest()).alias("codebooks_sha256"),
    )
