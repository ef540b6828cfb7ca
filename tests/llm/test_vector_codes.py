"""Vector codes against a plain version that compares every vector with every entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from sightline.llm import vector_codes
from sightline.llm.storage import read_table

VECTORS = "vec_id bigint, embedding array<float>, label int, code string, error string"


def plain_codes(rows: list, parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    whole = np.array([[int(np.floor(x * 1024.0)) for x in r[1]] for r in rows], object).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def nearest() -> list:
        return [[min((sum((x - e) ** 2), k) for k, e in enumerate(book)) for x, book in zip(row, books)] for row in whole]

    for _ in range(rounds):
        near = nearest()
        for part in range(parts):
            for k in range(books.shape[1]):
                own = [row[part] for row, best in zip(whole, near) if best[part][1] == k]
                if own:
                    books[part, k] = [x // len(own) for x in sum(own)]
    found = {r[0]: ("".join(f"{k:02x}" for _, k in best), sum(e for e, _ in best)) for r, best in zip(rows, nearest())}
    return found, books


def test_codes_equal_the_plain_version(spark):
    pick = np.random.default_rng(3)
    points = (pick.normal(0, 0.3, (5, 8))[pick.integers(0, 5, 150)] + pick.normal(0, 0.02, (150, 8))).astype(np.float32)
    points[20:40] = points[20]  # copies, which tie
    points[50] = [3e9, -3e9, 0, 0, 0, 0, 0, 0]  # squares beyond 64 bits
    rows = [(i * 3 - 40, p.tolist(), i % 3 or None, "x", None) for i, p in enumerate(points)]
    unusable = [(-500, None), (-501, [None] * 8), (-502, [float("nan")] * 8), (-503, [float("inf")] * 8), (-504, []), (-505, [0.5] * 4)]
    table = spark.createDataFrame(rows + [(i, v, 1, None, None) for i, v in unusable], VECTORS).repartition(3)
    codes, books = vector_codes.vector_codes(table, parts=2, entries=9, rounds=3)
    want, want_books = plain_codes([r for r in rows], 2, 9, 3)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == {
        k: (code, min(error, vector_codes.LARGEST_LONG)) for k, (code, error) in want.items()
    }
    assert (books == want_books).all()


def test_no_vectors_no_codes(spark):
    codes, books = vector_codes.vector_codes(spark.createDataFrame([(1, None, 1, None, None)], VECTORS))
    assert codes.collect() == [] and books is None
    with pytest.raises(ValueError):
        vector_codes.vector_codes(spark.createDataFrame([(1, [0.5] * 6, 1, None, None)], VECTORS))


def test_hilbert_neighbours_touch():
    cells = np.array([(x, y) for x in range(16) for y in range(16)])
    # Two more corners stretch the box, so that every cell has its own place on the curve.
    path = cells[np.argsort(vector_codes.hilbert_keys(cells))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_registered_query(spark, odd):
    got = vector_codes.embedding_codes(spark, odd).collect()
    rows = [tuple(r) for r in read_table(spark, odd, "embeddings").select("vec_id", "embedding", "label").collect()]
    rows = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = np.floor(np.array([r[1] for r in sorted(rows)]) * 1024).astype(np.int64).reshape(len(rows), 4, 16)
    books = whole[:256].transpose(1, 0, 2).copy()
    for last in (False,) * 4 + (True,):
        distances = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes, errors = distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)
        for part, entry in {(p, k) for row in codes for p, k in enumerate(row)} if not last else ():
            own = whole[codes[:, part] == entry, part]
            books[part, entry] = own.sum(axis=0) // len(own)
    labels: dict = {}
    for r, e in zip(sorted(rows), errors.tolist()):
        labels[r[2]] = labels.get(r[2], 0) + e
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    want = [(r[0], bytes(c.astype(np.uint8)).hex(), e, labels[r[2]], digest) for r, c, e in zip(sorted(rows), codes, errors.tolist())]
    assert sorted(map(tuple, got)) == want
