"""Mixing sources to target weights by hierarchical token budgets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.storage import read_table, stored

LEVELS = ("domain", "lang", "source")

#: Each leaf's epoch is ordered in this many steps; only the last, partly taken step is sorted.
STEPS = 1024

#: Which domain a source belongs to; sources that no pattern matches are "web".
DOMAINS = {"reference": "^src[0-4]$", "forum": "^src([5-9])$"}

#: Relative weights of the nodes of each level; nodes without an entry weigh 1.
WEIGHTS = {"domain": {"reference": 3.0, "forum": 1.0, "web": 2.0}, "lang": {"en": 4.0}}


def token_count(text: str = "text") -> Column:
    """Tokens of a text, taken as its UTF-8 bytes over four, rounded up (a null text has none)."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("bigint")


def source_domain(domains: Mapping[str, str], source: str = "source") -> Column:
    named = F.lit(None).cast("string")
    for name, pattern in reversed(domains.items()):
        named = F.when(F.col(source).rlike(pattern), name).otherwise(named)
    return F.coalesce(named, F.lit("web"))


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    own = F.lit(1.0)
    for name, weight in weights.get(level, {}).items():
        own = F.when(F.col(level) == name, float(weight)).otherwise(own)
    return own


def _share(nodes: DataFrame, above: Sequence[str], level: str) -> DataFrame:
    """Divide each parent's ``budget`` among its children by weight, up to their ``room``.

    Siblings that lack tokens leave their remainder to the others in proportion to the others'
    weights. In order of room over weight, a child is short exactly if its room is below its share
    of what the shorter ones before it have left, so running sums give the result in one pass.
    """
    siblings = Window.partitionBy(*above)
    order = siblings.orderBy(F.col("room") / F.col("weight"), level)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ratio = nodes.withColumn("_level", left / weight_left)
    ratio = ratio.withColumn("_short", F.col("room") <= F.col("weight") * F.col("_level"))
    first_full = F.first(F.when(~F.col("_short"), F.col("_level")), ignorenulls=True)
    water = first_full.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ratio.withColumn(
        "budget", F.when(F.col("_short"), F.col("room")).otherwise(F.col("weight") * F.coalesce(water, F.lit(0.0)))
    ).drop("_level", "_short", "room", "weight")


def leaf_budgets(
    leaves: DataFrame, share: float, epochs: int, weights: Mapping[str, Mapping[str, float]] | None = None
) -> DataFrame:
    """``domain, lang, source, tokens, budget`` from each leaf's ``tokens``.

    The mix has ``share`` of all tokens there are; a leaf can give its tokens up to ``epochs`` times.
    Going down the tree, a node's budget is divided among its children by weight, and what a subtree
    cannot fill goes to its siblings; only what all siblings lack is left to the parent's siblings.
    A weight of 0 switches a node and all below it off.
    """
    weights = weights or {}
    room = (F.col("tokens") * float(epochs)).alias("room")
    everything = Window.partitionBy(F.lit(0))  # over the domains only
    budgets = None
    for depth, level in enumerate(LEVELS):
        above, node = LEVELS[:depth], LEVELS[: depth + 1]
        nodes = leaves.select(*node, room).groupBy(*node).agg(F.sum("room").alias("room"))
        nodes = nodes.withColumn("weight", _weight(level, weights))
        if depth:
            nodes = nodes.join(budgets, list(above))
        else:
            nodes = nodes.withColumn("budget", F.sum("room").over(everything) * (share / epochs))
        budgets = _share(nodes.where("weight > 0"), above or [F.lit(0)], level)
    return leaves.join(budgets, list(LEVELS), "left").fillna(0.0, ["budget"])


def mix_sources(
    docs: DataFrame,
    share: float = 1.0,
    epochs: int = 4,
    seed: int = 17,
    domains: Mapping[str, str] = DOMAINS,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
) -> DataFrame:
    """``docs`` with ``_tokens`` and ``_copies``: how many times each row is in the mix (0: not at all).

    Rows of a leaf (domain, language, source) are ordered by a seeded hash. Its budget is a prefix
    of that order repeated for up to ``epochs`` epochs: whole epochs first, then the rows whose
    tokens begin within the rest. The order is split in ``STEPS`` hash ranges; their sizes tell the
    range in which the prefix ends, and only that one is sorted, so no task holds a whole source.

    Null languages and sources are leaves named "". Rows without text have no tokens and are taken
    with the rows around them. Repeated rows are taken together. All columns are kept, but for earlier
    ``_tokens`` and ``_copies``; an empty table gives an empty mix.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    own = F.struct(
        source_domain(domains).alias("domain"), F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
    )
    keyed = docs.drop("_tokens", "_copies").select(
        own.alias("_leaf"), token_count().alias("_tokens"), place.alias("_place"),
        F.pmod(F.shiftright(place, 20), F.lit(STEPS)).cast("int").alias("_step"), F.struct("*").alias("_row"),
    )
    steps = stored(
        keyed.groupBy("_leaf", "_step").agg(F.sum("_tokens").alias("tokens")).select("_leaf.*", "_step", "tokens"), "mix-steps"
    )
    budgets = leaf_budgets(steps.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), share, epochs, weights)
    so_far = Window.partitionBy(*LEVELS).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    begun = (
        steps.withColumn("start", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
        .join(budgets.withColumnRenamed("tokens", "total"), list(LEVELS))
        .withColumn("whole", F.when(F.col("total") > 0, F.floor(F.col("budget") / F.col("total") + 1e-9)).otherwise(0))
        .withColumn("rest", F.col("budget") - F.col("whole") * F.col("total"))
        .where("start < rest or start = 0")
    )
    cuts = stored(
        begun.groupBy(F.struct(*LEVELS).alias("_leaf"), F.col("whole").cast("int").alias("_whole"))
        .agg(F.max(F.struct("start", "_step", "rest")).alias("top"))
        .select("_leaf", "_whole", F.col("top._step").alias("_cut"), (F.col("top.rest") - F.col("top.start")).alias("_open")),
        "mix-cuts",
    )
    inside = Window.partitionBy("_leaf").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        keyed.select("_leaf", "_step", "_place", "_tokens").join(cuts, "_leaf").where("_step = _cut")
        .withColumn("_begin", F.coalesce(F.sum("_tokens").over(inside), F.lit(0)))
        .where("_begin < _open").groupBy("_leaf").agg(F.max("_place").alias("_last"))
    )
    taken = (F.col("_step") < F.col("_cut")) | ((F.col("_step") == F.col("_cut")) & (F.col("_place") <= F.col("_last")))
    decided = keyed.join(cuts.join(last, "_leaf", "left"), "_leaf")
    return decided.select(
        "_row.*", "_tokens", (F.col("_whole") + F.coalesce(taken, F.lit(False)).cast("int")).alias("_copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix with the columns of ``docs``, each as often as it is in the mix."""
    mixed = mix_sources(docs, **options).where("_copies > 0")
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    return mixed.select(F.explode(F.array_repeat(row, F.col("_copies"))).alias("row")).select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the mix with the epoch it is taken in."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mix_sources(docs).where("_copies > 0")
    return mixed.select(
        "doc_id", source_domain(DOMAINS).alias("domain"), "lang", "source", F.col("_tokens").alias("n_tokens"),
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("epoch"),
    )
