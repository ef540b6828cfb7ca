"""Repeated strings against a plain count of all strings, and suffix arrays against sorting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from sightline.llm import repeats
from sightline.llm.storage import read_table
from sightline.llm.suffix_array import suffix_array

DOCS = "doc_id bigint, text string, doc string, spans int"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-1, 2), max_size=40), st.integers(1, 4))
def test_suffix_array_sorts_all_suffixes(symbols, times):
    symbols = symbols * times
    assert suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def plain_cut(texts: list[bytes], length: int) -> list[tuple[list, bytes]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for text in texts:
        gone, reach = bytearray(len(text)), 0
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                low = max(i, reach)
                reach = i + length
                gone[low:reach] = b"\1" * (reach - low)
        edges = [i for i in range(len(text) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(text) else 0)]
        result.append((list(zip(edges[::2], edges[1::2], strict=True)), bytes(b for b, g in zip(text, gone) if not g)))
    return result


def test_repeats_equal_a_plain_count(spark):
    pick = random.Random(11)

    def prose(n: int) -> str:
        return " ".join(pick.choice(["über", "word", "ß"]) + str(pick.randrange(900)) for _ in range(n))

    shared, other = prose(120), prose(45)
    texts = [prose(20) + shared[pick.randrange(300) :] + prose(30) for _ in range(30)]  # overlapping excerpts
    texts += [prose(9) + shared[i : i + 300] + prose(9) for i in (0, 1, 50, 299)]
    texts += [other[:n] for n in (255, 256, 257, 258)]  # around the length that counts
    texts += [other + "\n" + other, "a" * 3000, "ab" * 900, "", None, None, "short", prose(20_000) + shared]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(7, prose(90), None, None)] * 2 + [(None, prose(80), None, None)]
    got = repeats.without_repeats(spark.createDataFrame(rows, DOCS).repartition(5), length=256).collect()
    want = plain_cut([(r[1] or "").encode() for r in rows], 256)
    found = sorted((r["doc_id"] is None, r["doc_id"] or 0, [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in got)
    assert found == sorted((r[0] is None, r[0] or 0, *cut) for r, cut in zip(rows, want, strict=True))
    assert repeats.without_repeats(spark.createDataFrame([], DOCS)).collect() == []


def test_registered_query_equals_a_plain_count(spark, odd):
    rows = read_table(spark, odd, "documents").select("doc_id", "text").collect()
    texts = [(r["text"] or "").encode() for r in rows]
    want = [
        (r["doc_id"], len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for r, text, (spans, kept) in zip(rows, texts, plain_cut(texts, 400), strict=True)
    ]
    assert sorted(map(tuple, repeats.document_repeats(spark, odd).collect())) == sorted(want)
