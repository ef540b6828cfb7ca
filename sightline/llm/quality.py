"""Quality rules: an ordered decision list learned from labelled text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.storage import read_table

#: Bound on the labelled documents whose statistics the rules are learned from.
SAMPLE_ROWS = 10_000

BLANK = r"[\x20\x09-\x0D]"
BLANKS, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
WINDOW = 5


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as ``_row``, with counts over the whole text (all 0 for null), each with a leading ``_``:

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` and ``n_dup_lines``
    (lines with a word; those equal to an earlier one), ``n_repeat_words`` (words in five-word windows that
    occur twice or more) and ``n_distinct`` (words).
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def without(characters: str) -> Column:
        return F.char_length(F.translate(whole, characters, ""))

    rows = docs.select(
        F.struct("*").alias("_row"),
        F.array_remove(F.split(whole, f"{BLANK}+"), "").alias("_words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{BLANK[1:]}")).alias("_lines"),
        without(BLANKS).alias("_solid"), F.char_length(whole).alias("_all"), without(SYMBOLS).alias("_plain"),
    )
    last = F.size("_words") - WINDOW
    keys = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    rows = rows.withColumn("_keys", F.when(last >= 0, keys).otherwise(F.array().cast("array<bigint>")))
    # Only texts with a repeated window go on. Sorting brings equal windows together: both places count.
    placed = F.sort_array(F.transform("_keys", lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_keys")) < F.size("_keys"), placed))
    rows = rows.withColumn("_twins", F.filter(
        F.zip_with("_sorted", F.slice("_sorted", 2, F.greatest(F.size("_sorted"), F.lit(1))),
                   lambda a, b: F.when(a["key"] == b["key"], F.array(a["at"], b["at"]))),
        lambda pair: pair.isNotNull(),
    ))
    rows = rows.withColumn("_places", F.sort_array(F.array_distinct(F.flatten("_twins"))))
    covered = F.aggregate(
        F.zip_with("_places", F.slice("_places", 2, F.greatest(F.size("_places"), F.lit(1))),
                   lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n,
    )
    counts = {
        "n_words": F.size("_words"), "word_chars": F.col("_solid"), "n_symbols": F.col("_all") - F.col("_plain"),
        "n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)), "n_distinct": F.size(F.array_distinct("_words")),
    }
    # plain columns: Spark would compute the fields of a struct anew for every rule that reads them
    return rows.select("_row", *[value.cast("bigint").alias(f"_{name}") for name, value in counts.items()])


#: What rules may test: shares of words, lines or characters, from the counts.
FEATURES = {
    "words": ("n_words", None), "word_length": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"), "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct", "n_words"),
}


def feature(name: str) -> Column:
    over, under = FEATURES[name]
    value = F.col(f"_{over}").cast("double")
    return value / F.greatest(F.col(f"_{under}"), F.lit(1)) if under else value


@dataclass(frozen=True)
class Rule:
    """Texts that meet all ``tests`` (feature, above the threshold?, threshold) are rejected."""

    tests: tuple[tuple[str, bool, float], ...]

    def condition(self) -> Column:
        out = F.lit(True)
        for name, above, limit in self.tests:
            out = out & (feature(name) > limit if above else feature(name) <= limit)
        return out

    def fits(self, values: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(values.values()))), bool)
        for name, above, limit in self.tests:
            out &= (values[name] > limit) == above
        return out

    def __str__(self) -> str:
        return "reject if " + " and ".join(f"{n} {'>' if up else '<='} {limit:.4g}" for n, up, limit in self.tests)


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, purity: float = 0.9, least: int = 3) -> list[Rule]:
    """An ordered list of rules for the ``bad`` texts by sequential covering.

    A rule grows by the test with the highest information gain until it covers no good text of the
    growing rows, and is then pruned from its end to what is purest on the other rows. Texts it
    covers are set aside before the next rule. Learning ends when a rule is not pure enough.
    """
    rules, left = [], np.ones(len(bad), bool)
    grow = np.arange(len(bad)) % 3 != 0
    while (left & grow & bad).sum() >= least:
        tests: tuple = ()
        inside = left & grow
        while (inside & ~bad).any():
            p, n = (inside & bad).sum(), (inside & ~bad).sum()
            best, top = None, 1e-9
            for name, column in values.items():
                for limit in np.unique(np.quantile(column[inside & bad], np.linspace(0, 1, 33))):
                    for above in (True, False):
                        limit_ = np.nextafter(limit, -np.inf) if above else limit
                        hit = inside & ((column > limit_) == above)
                        p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                        gain = p1 * (np.log2(max(p1, 1e-9) / max(p1 + n1, 1)) - np.log2(p / (p + n)))
                        if p1 >= least and gain > top:
                            best, top = (name, above, float(limit_)), gain
            if best is None:
                break
            tests += (best,)
            inside &= Rule((best,)).fits(values)
        if not tests:
            break
        worth = []
        for k in range(1, len(tests) + 1):
            hit = Rule(tests[:k]).fits(values) & left & ~grow
            worth.append(((hit & bad).sum() + 1) / (hit.sum() + 2))
        rule = Rule(tests[: int(np.argmax(worth)) + 1])
        hit = rule.fits(values) & left
        if (hit & bad).sum() < purity * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules from at most ``rows`` labelled documents (the first by a hash of the id); none without labels."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(rows)
    known = with_statistics(sample).select("_row.quality", *[feature(name).alias(name) for name in FEATURES]).collect()
    known.sort(key=lambda row: tuple(row))
    order = np.random.default_rng(0).permutation(len(known))
    values = {name: np.array([row[name] for row in known], float)[order] for name in FEATURES}
    return learn_rules(values, np.array([row["quality"] == 0 for row in known], bool)[order]) if known else []


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """:func:`with_statistics` of ``docs`` with ``_base_failed`` and ``_kept``.

    The base rule rejects texts of fewer than ten words and those with more than a fifth of their
    words in repeated windows; the learned rules follow in their order. Null and empty texts fail.
    All columns are kept; repeated rows are judged alike.
    """
    base = (F.col("_n_words") < 10) | (100 * F.col("_n_repeat_words") > 20 * F.col("_n_words"))
    kept = F.when(base, False)
    for rule in rules:
        kept = kept.when(rule.condition(), False)
    return with_statistics(docs).withColumn("_base_failed", base).withColumn("_kept", kept.otherwise(True))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The statistics and the verdict of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, rules_from_labels(docs, read_table(spark, sf_dir, "labels")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("_row.doc_id", *[F.col(f"_{name}").alias(name) for name in counts], F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))
