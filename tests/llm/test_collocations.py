"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from sightline.llm import collocations
from sightline.llm.storage import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id bigint, text string, lang string, n int, phrase string, size string"


def plain_collocations(rows: list, min_count: int, top: int) -> set:
    counts, words, found = {}, Counter(), set()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            tokens = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(tokens)
            own = counts.setdefault(lang, Counter())
            own.update(tuple(tokens[i : i + size]) for size in (1, 2, 3) for i in range(len(tokens) - size + 1))
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * own[q]}
        ranked = []
        for p, a in candidates.items():
            cuts = ((1000000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            score, k = min(cuts)
            if p not in inside:
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return found


def test_collocations_equal_a_plain_count(spark):
    pick = random.Random(5)
    names = ["New", "york", "Zürich", "of", "the", "state", "a", "b", "ÀB", "x y"]
    texts = ["".join(pick.choice(names) + pick.choice([" ", " ", "\t ", ", ", ".", "\n"]) for _ in range(60)) for _ in range(40)]
    texts += [None, "", " \t", "...", "word", "the the the the " * 2000]
    rows = [(i, text, [None, "en", "de"][i % 3], i, "x", None) for i, text in enumerate(texts)] + [(0, texts[0], None, 1, None, None)] * 3
    got = collocations.collocations(spark.createDataFrame(rows, DOCS).repartition(3), min_count=4, top=50)
    want = plain_collocations([(r[1], r[2]) for r in rows], 4, 50)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 50
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_registered_query_equals_a_plain_count(spark, odd):
    rows = [tuple(r) for r in read_table(spark, odd, "documents").select("text", "lang").collect()]
    assert {tuple(r) for r in collocations.document_collocations(spark, odd).collect()} == plain_collocations(rows, 10, 2000)


def test_merged_summaries_keep_every_frequent_key():
    pick = np.random.default_rng(1)
    for least in (5, 20, 100):
        items = np.concatenate([np.repeat(np.arange(30), least), pick.integers(100, 100_000, 20_000)]).astype(np.uint64)
        pick.shuffle(items)
        capacity = len(items) // least + 1
        summaries = (np.unique(part, return_counts=True) for part in np.array_split(items, 37))
        keys, counts, lost = collocations.merge_summaries(summaries, capacity)
        assert len(keys) <= capacity and lost < least
        exact = dict(zip(*np.unique(items, return_counts=True), strict=True))
        assert {k for k, n in exact.items() if n >= least} <= set(keys[counts + lost >= least])
        assert all(exact[k] - lost <= n <= exact[k] for k, n in zip(keys, counts, strict=True))
