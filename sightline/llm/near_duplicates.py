"""Near-duplicate documents by circulant MinHash and exact Jaccard confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.storage import read_table, stored
from sightline.llm.words import BLANK_SEPARATED, hash_words, mix64, shingle_set

#: Bands of coordinates. With these, a pair at a similarity of 0.8 shares no band once in 300,000 times.
BANDS, ROWS = 24, 4

#: 64-bit words in the odd sketch of a shingle set.
SKETCH_WORDS = 16

SIGNATURE = (
    "doc_id bigint, text_hash bigint, set_id binary, n_shingles bigint, bands array<bigint>, sketch array<bigint>"
)


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = x ^ (x >> np.uint32(16))
    x = x * np.uint32(0x7FEB352D)
    x = x ^ (x >> np.uint32(15))
    x = x * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)


def circulant_minhash(shingles: np.ndarray) -> np.ndarray:
    """All coordinates from two permutations of the 32-bit integers.

    The first (the mixed shingle hash) breaks up any structure of the items; the second is
    applied after a circular shift by 0, 1, 2, ..., one shift per coordinate.
    """
    first = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_SHIFTS), np.uint32(0xFFFFFFFF))
    for at in range(0, len(first), 1024):
        out = np.minimum(out, _permute(first[at : at + 1024, None] + _SHIFTS).min(axis=0))
    return out


def _bands(shingles: np.ndarray) -> np.ndarray:
    grouped = circulant_minhash(shingles).reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mix64(key ^ grouped[:, k]) + grouped[:, k]
    return key.view(np.int64)


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    return np.array([len(shingles) + mix64(shingles).sum(), mix64(~shingles).sum()], np.uint64).tobytes()


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per hash slot: whether an odd number of shingles fall into it.

    Every shingle that only one of two sets has turns one bit, so two sketches never differ in
    more bits than the sets differ in shingles.
    """
    slots = 64 * SKETCH_WORDS
    odd = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(percent: int) -> str:
    """Condition on ``n, sketch, other_n, other_sketch`` that every pair at ``percent`` or more meets.

    With a Jaccard similarity of J, the sets differ in (1 - J) / (1 + J) of their summed sizes.
    """
    turned = " + ".join(f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(SKETCH_WORDS))
    return (
        f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)"
        f" AND {100 + percent} * ({turned}) <= {100 - percent} * (n + other_n)"
    )


def _sign(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, bands, sketches = [], [], [], []
            for part in hash_words(batch.column("text"), BLANK_SEPARATED):
                for i in range(part.rows):
                    own = shingle_set(part.hashes[part.first[i] : part.first[i + 1]], shingle_words)
                    sizes.append(len(own))
                    ids.append(_set_id(own))
                    bands.append(_bands(own) if len(own) else None)
                    sketches.append(odd_sketch(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(ids, pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "set_id", "n_shingles", "bands", "sketch"],
            )

    return run


def _overlap(shingle_words: int):
    """Sizes of the intersection and the union of each pair's full shingle sets."""

    def sets(texts: pa.Array) -> list[np.ndarray]:
        return [
            shingle_set(part.hashes[part.first[i] : part.first[i + 1]], shingle_words)
            for part in hash_words(texts, BLANK_SEPARATED)
            for i in range(part.rows)
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                hubs = batch.column("b_text").dictionary_encode()
                left, right = sets(batch.column("a_text")), sets(hubs.dictionary)
                both = [
                    len(np.intersect1d(own, right[k], assume_unique=True))
                    for own, k in zip(left, hubs.indices.to_pylist(), strict=True)
                ]
                either = [
                    len(own) + len(right[k]) - n
                    for own, k, n in zip(left, hubs.indices.to_pylist(), both, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(both, pa.int64()), pa.array(either, pa.int64())],
                    ["a", "b", "both", "either"],
                )

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Two documents are linked if their sets of distinct ``shingle_words``-word shingles (A-Z
    lower-cased, words between blanks) have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest ``doc_id`` reachable over links, and the document with
    that id is ``kept``.

    1. Documents with equal shingle sets become one class, so copies cost nothing further.
    2. Circulant MinHash bands gather similar classes in buckets. Every class is compared
       with its bucket's hub on the full texts.
    3. Buckets that still hold several components compare the members outside their largest
       component with all others, so that no link is lost and no bucket emits all its pairs.

    Odd sketches rule out most pairs below ``percent``, and never one at or above it, before
    any text is read. They tell little about sets of several thousand shingles.

    Null or wordless texts have no shingles and are linked with nothing. Texts shorter than a
    shingle are one shingle. Rows with a null ``doc_id`` join their copies' component, and are kept
    only if the component has no id at all. Repeated ids are told apart by ``text_hash``
    (``xxhash64`` of the text). Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    signed = stored(rows.mapInArrow(_sign(shingle_words), SIGNATURE), "minhash")
    classes = stored(
        signed.where("n_shingles > 0").groupBy("set_id").agg(
            F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.min("doc_id").alias("low_id"),
            F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
        ),
        "minhash-classes",
    )
    buckets = stored(_buckets(classes), "minhash-buckets")
    samples = classes.select("set_id", "sample.*")
    linked_enough = f"100 * both >= {percent} * either"
    sketches = classes.select(F.col("set_id").alias("a"), "n", "sketch")
    others = sketches.select([F.col(c).alias(f"other_{c}") for c in sketches.columns])
    pairs = (
        buckets.where("a != hub").select("a", "hub").distinct()
        .join(sketches, "a").join(others, F.col("hub") == F.col("other_a"))
        .where(_may_be_similar(percent)).select("a", F.col("hub").alias("b"))
    )
    tried = stored(_compare(stored(pairs, "minhash-pairs"), samples, rows, shingle_words), "minhash-tried")
    groups = connected_components(tried.where(linked_enough).select("a", "b"))
    rest = stored(_untried(buckets, tried, groups, sketches, percent), "minhash-rest")
    more = _compare(rest, samples, rows, shingle_words).where(linked_enough).select("a", "b")

    joined = connected_components(groups.toDF("a", "b").union(more)).withColumnRenamed("node", "set_id")
    labelled = classes.select("set_id", "low_id").join(joined, "set_id")
    lowest = labelled.groupBy("component").agg(F.min("low_id").alias("linked_id"))
    linked = labelled.join(lowest, "component").select("set_id", "linked_id")
    own = classes.select("set_id", "low_id").join(linked, "set_id", "left")
    own = own.select("set_id", F.coalesce("linked_id", "low_id").alias("class_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    return (
        signed.drop("bands").join(own, "set_id", "left")
        .select("doc_id", "text_hash", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def _buckets(classes: DataFrame) -> DataFrame:
    """``(band, a, hub)``: the classes of every bucket that holds more than one.

    The hub is the class that meets most others over all its buckets: the least edited of a
    family of copies, hence the one that most of them are similar to.
    """
    placed = classes.select(F.col("set_id").alias("a"), F.explode("bands").alias("band"))
    crowded = placed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    placed = placed.join(crowded, "band")
    met = placed.groupBy("a").agg(F.sum("members").alias("met"))
    placed = placed.join(met, "a")
    hubs = placed.groupBy("band").agg(F.max(F.struct("met", "a")).alias("top"))
    return placed.join(hubs, "band").select("band", "a", F.col("top.a").alias("hub"))


def _untried(buckets: DataFrame, tried: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that share a bucket, are not yet connected and may still be similar."""
    placed = buckets.select("band", "a").join(groups.withColumnRenamed("node", "a"), "a", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "a")), "minhash-placed")
    largest = (
        placed.groupBy("band", "component").agg(F.count("*").alias("size"))
        .groupBy("band").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts"))
        .where("parts > 1").select("band", F.col("top.component").alias("top"))
    )
    split = stored(placed.join(largest, "band").join(sketches, "a"), "minhash-split")
    other = split.drop("top").select("band", *[F.col(c).alias(f"other_{c}") for c in ("a", "n", "sketch", "component")])
    found = (
        split.where("component != top").join(other, "band")
        .where("component != other_component").where(_may_be_similar(percent))
        .select(F.greatest("a", "other_a").alias("a"), F.least("a", "other_a").alias("b")).distinct()
    )
    done = tried.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return found.join(done, ["a", "b"], "left_anti")


def _compare(pairs: DataFrame, samples: DataFrame, rows: DataFrame, shingle_words: int) -> DataFrame:
    """``(a, b, both, either)``: the exact overlap of the classes' sample texts."""
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = samples.join(needed, "set_id", "left_semi").withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    texts = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    texts = stored(texts.select("set_id", "text"), "minhash-texts")
    left = texts.select(F.col("set_id").alias("a"), F.col("text").alias("a_text"))
    right = texts.select(F.col("set_id").alias("b"), F.col("text").alias("b_text"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "a_text", "b_text")
    return both.mapInArrow(_overlap(shingle_words), "a binary, b binary, both bigint, either bigint")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of every near-duplicate component, with all its columns; repeated rows become one."""
    found = near_duplicates(docs, shingle_words, percent)
    key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), "text_hash")
    kept = found.where("kept").select(key.alias("_key")).distinct()
    own = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    rows = docs.select(own.alias("_key"), F.struct("*").alias("_row")).join(kept, "_key", "left_semi")
    return rows.dropDuplicates(["_key"]).select("_row.*")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of the documents over two-word shingles."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
