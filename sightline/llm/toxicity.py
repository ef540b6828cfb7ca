"""Toxic documents by a weighted finite-state grammar over clauses."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.storage import read_table, stored

#: Bound on the labelled documents that the lexicon and the weights are learned from.
SAMPLE_ROWS = 10_000
#: Bounds on the insult stems considered, and the lengths a stem may have.
CANDIDATES, STEM_LETTERS = 4_000, range(4, 9)

#: Common insults, as the lexicon starts; labelled texts add the stems that these do not explain.
INSULTS = (
    "idiot moron stupid dumb fool imbecile loser scum trash garbage pathetic worthless disgusting clown coward "
    "dummkopf abschaum versager widerlich crétin ordure minable dégoûtant estúpido imbécil basura asqueroso"
)

#: Closed word classes of the grammar (English, German, French, Spanish).
TARGETS = (
    "you your yours he she they him her them those these people du dein deine ihr euch er sie "
    "tu toi vous ton votre il elle ils elles tú usted ustedes vosotros él ella ellos ellas"
)
THREATS = (
    "kill hurt destroy beat burn hang shoot stab töten umbringen verletzen schlagen "
    "tuer frapper détruire brûler matar golpear destruir quemar"
)
NEGATIONS = (
    "not no never nobody none isn't aren't wasn't weren't don't doesn't didn't won't wouldn't can't cannot "
    "nicht kein keine nie ne pas jamais aucun nunca jamás ningún ninguna"
)
REPORTS = "said says wrote writes called claims quoted sagte schrieb nannte dit écrit appelle dijo dice escribió llamó"

INSULT, THREAT, TARGET, NEGATION, REPORT = "ITYNR"

#: Kinds of scored clauses: (core, at a target, hedge). Hedged: negated or reported.
KINDS = [(core, aimed, hedge) for core in (INSULT, THREAT) for aimed in (False, True) for hedge in ("", NEGATION, REPORT)]
#: Log-odds that the learned weights are drawn towards, in the order of KINDS.
PRIOR = [2.5, 0.5, 0.5, 3.0, 0.5, 0.5, 0.0, 0.0, 0.0, 0.5, 0.0, 0.0]

#: A colon after a reporting word opens what is reported, in the same clause.
_CLAUSE_END = re.compile(r"[.!?;\n]|:" + "".join(rf"(?<!\b{word}:)" for word in REPORTS.split()))
_WORDS = re.compile(r"[^\W\d_]{4,}")


def lexical_transducer(insults: Iterable[str]) -> Callable[[str], Iterator[tuple[int, str]]]:
    """Text to the positions and symbols of its grammar words; an insult is a stem with any ending."""
    classes = [(INSULT, "|".join(re.escape(stem) for stem in sorted(insults)) or r"(?!)", r"\w*")]
    classes += [(symbol, words.replace(" ", "|").replace("'", "['’]"), r"\b") for symbol, words in
                ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS))]
    core = re.compile(r"\b(?:" + "|".join(f"(?P<{s}>(?:{w}){end})" for s, w, end in classes[:2]) + ")")
    rest = re.compile(r"\b(?:" + "|".join(f"(?P<{s}>(?:{w}){end})" for s, w, end in classes) + ")")

    def run(text: str) -> Iterator[tuple[int, str]]:
        done = 0
        for found in core.finditer(text):  # clauses without an insult or threat have no score
            if found.start() < done:
                continue
            start = max((m.end() for m in _CLAUSE_END.finditer(text, done, found.start())), default=done)
            end = _CLAUSE_END.search(text, found.end())
            done = end.start() if end else len(text)
            for word in rest.finditer(text, start, done):
                yield start, word.lastgroup

    return run


def clause_transducer(symbols: Iterable[tuple[int, str]]) -> Counter:
    """Symbols to the number of clauses of each kind.

    In a clause, a target anywhere aims the insult or threat; a negation or reporting word hedges
    those that follow it. Every insult counts, a hedge reaching to the end of its clause.
    """
    clauses, kinds = {}, Counter()
    for clause, symbol in symbols:
        clauses.setdefault(clause, []).append(symbol)
    for run in clauses.values():
        aimed, hedge = TARGET in run, ""
        for symbol in run:
            if symbol in (NEGATION, REPORT):
                hedge = symbol
            elif symbol != TARGET:
                kinds[symbol, aimed, hedge] += 1
    return kinds


@dataclass(frozen=True)
class ToxicityGrammar:
    """The learned insult stems and the weight of each kind of clause."""

    insults: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def features(self, texts: pd.Series) -> np.ndarray:
        lex, out = lexical_transducer(self.insults), np.zeros((len(texts), len(KINDS)))
        for i, text in enumerate(texts):
            if text:
                kinds = clause_transducer(lex(text.lower()))
                out[i] = [kinds[kind] for kind in KINDS]
        return np.log1p(out)

    def score(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(texts) @ np.array(self.weights) + self.bias)))


def _stems(text: str) -> set[str]:
    words = set(_WORDS.findall((text or "").lower()))
    return {word[:n] for word in words for n in STEM_LETTERS if len(word) >= n}


def _learn_insults(sample: DataFrame) -> tuple[str, ...]:
    """The common insults and the word beginnings, found in toxic texts only, that explain the others.

    Sequential covering: the stem that explains most texts not yet explained twice comes first, so
    the other words of a much-copied toxic text add nothing once its insults are known.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic].update(_stems(text))
            yield pd.DataFrame([(stem, n, seen[0][stem]) for stem, n in seen[1].items()], columns=["stem", "toxic", "clean"])
            # clean texts matter only for stems that some toxic text has
            rest = [(stem, 0, n) for stem, n in seen[0].items() if stem not in seen[1]]
            yield pd.DataFrame(rest, columns=["stem", "toxic", "clean"])

    pure = (
        sample.mapInPandas(count, "stem string, toxic bigint, clean bigint").groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 3 and 50 * clean <= toxic")
        .orderBy(F.desc("toxic"), F.length("stem"), "stem").limit(CANDIDATES)
    )
    known = {row["stem"]: i for i, row in enumerate(pure.collect())}

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"stems": [[known[s] for s in _stems(text) if s in known] for text in batch["text"]]})

    texts = [row["stems"] for row in sample.where("toxic = 1").select("text").mapInPandas(match, "stems array<int>").collect()]
    has = np.zeros((len(texts), len(known)), bool)
    for i, stems in enumerate(texts):
        has[i, stems] = True
    names, chosen = list(known), INSULTS.split()
    common = [any(word.startswith(name) for word in chosen) for name in names]
    times = 2 * has[:, common].any(axis=1)
    has[:, common] = False
    while len(known) and len(texts):
        gain = has[times < 2].sum(axis=0)
        best = int(gain.argmax())
        if gain[best] < 3:
            break
        chosen.append(names[best])
        times += has[:, best]
        has[:, [name.startswith(names[best]) for name in names]] = False
    return tuple(chosen)


def learn_grammar(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityGrammar:
    """A grammar from at most ``rows`` labelled documents, the first by a hash of the id.

    Labels that are null or belong to the held-out fifth (:func:`held_out`) are never used. With
    nothing to learn from, no text is toxic.
    """
    chosen = (
        labels.where(~held_out("doc_id") & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    sample = stored(sample.select("text", F.col("toxic").cast("int").alias("toxic")).limit(rows), "toxicity-sample")
    grammar = ToxicityGrammar(_learn_insults(sample), tuple(PRIOR), -1.5)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "x": list(grammar.features(batch["text"]))})

    grouped = sample.mapInPandas(measure, "toxic int, x array<double>").groupBy("x").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")
    ).collect()
    if not grouped:
        return grammar
    x = np.array([[*row["x"], 1.0] for row in grouped])
    toxic, n = (np.array([row[c] for row in grouped], float) for c in ("toxic", "n"))
    prior = np.array([*PRIOR, -1.5])
    weights = prior.copy()
    for _ in range(30):  # Newton's method for a ridge towards the prior
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - n * p) - (weights - prior)
        weights += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(prior)), slope)
    return ToxicityGrammar(grammar.insults, tuple(weights[:-1]), float(weights[-1]))


def held_out(doc_id: str) -> Column:
    """The fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_score(grammar: ToxicityGrammar) -> Callable[[str], Column]:
    """A function of a text column: the probability that the text is toxic (null and empty texts too)."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(grammar.score(texts))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``_toxicity``, the probability that the whole text is toxic.

    Insult, threat, target, negation and reported-speech transducers read every clause; the score
    weighs clauses by kind. Only the text decides. All columns are kept; repeated rows score alike.
    """
    return docs.withColumn("_toxicity", toxicity_score(learn_grammar(docs, labels))("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, unchanged; null texts stay."""
    return docs.where(toxicity_score(learn_grammar(docs, labels))("text") < limit)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, with the held-out ones marked."""
    scored = score_toxicity(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= 0.5).cast("int").alias("predicted"),
    )
