"""Secrets in text: known forms, and weak candidates linked to the other parts of a credential."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.storage import read_table, stored

#: kind: (pattern, group that must have the least length, least length, part of a credential).
KNOWN = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, "secret"
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16, "identifier"),
    "hex": (r"[0-9a-f]{32,}", 0, 32, "secret"),  # maximal runs, so the length may stand in the pattern
}
#: Too common to report alone: a login, a mixed token of letters and digits, an address of a service.
WEAK = {
    "login": (r"""\b(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]+""", 0, 8, "identifier"),
    "key": (r"\b[A-Za-z0-9+/_]{16,}", 0, 16, "secret"),  # counts only if it is MIXED
    "endpoint": (r"""\b[a-z][a-z0-9+]*://[^\s"'<>]+""", 0, 8, "endpoint"),
}
KINDS = KNOWN | WEAK
#: What a key must hold. Tested on matches, as a lookahead would read on through long runs from each of their words.
MIXED = ("[0-9]", "[A-Z]", "[a-z]")

#: Parts of one credential begin within this many characters of each other.
SCOPE = 300


def _matches(kind: str) -> Column:
    """Leftmost non-overlapping matches, each with the length of the text between it and the one before."""
    pattern, group, _, _ = KINDS[kind]
    hits, sized = (F.regexp_extract_all("text", F.lit(pattern), F.lit(g)) for g in (0, group))
    if kind == "key":
        sized = F.transform(sized, lambda own: F.when(own.rlike(MIXED[0]) & own.rlike(MIXED[1]) & own.rlike(MIXED[2]), own).otherwise(""))
    parts = F.zip_with(
        F.zip_with(F.split("text", pattern, -1), hits, lambda gap, hit: F.struct(F.char_length(gap).alias("gap"), F.char_length(hit).alias("length"))),
        sized, lambda part, own: F.struct(F.lit(kind).alias("kind"), part["gap"].alias("gap"), part["length"].alias("length"), F.char_length(own).alias("sized")),
    )
    return F.when(F.col("text").rlike(pattern), parts)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``text_hash, kind, start, end`` of every secret in the distinct texts of ``docs``.

    Positions are code points, the end exclusive. Known forms are always reported. Weak candidates
    are reported only with their complement: a key near an identifier, a login near a secret, an
    endpoint near both. A range window over the sorted parts of a text is the interval join: it
    looks at the parts within ``SCOPE`` of each, never at all pairs.

    Equal texts are searched once. Null and empty texts have no secrets; other columns are ignored.
    """
    texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    found = None
    for kind in KINDS:
        own = texts.select("text_hash", F.posexplode(_matches(kind)).alias("nth", "part")).select("text_hash", "nth", "part.*")
        found = own if found is None else found.union(own)
    order = Window.partitionBy("text_hash", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(order)
    placed = found.distinct().select("text_hash", "kind", "sized", (end - F.col("length")).alias("start"), end.alias("end"))
    least = F.create_map(*[F.lit(x) for kind, (_, _, n, _) in KINDS.items() for x in (kind, n)])
    role = F.create_map(*[F.lit(x) for kind, (_, _, _, part) in KINDS.items() for x in (kind, part)])
    parts = placed.where(F.col("sized") >= least[F.col("kind")]).withColumn("role", role[F.col("kind")])

    near = Window.partitionBy("text_hash").orderBy("start").rangeBetween(-SCOPE, SCOPE)
    so_far = Window.partitionBy("text_hash").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    known = F.col("kind").isin(*KNOWN)
    has = {part: F.max(F.col("role") == part).over(near) for part in ("identifier", "secret")}
    linked = (
        F.when(F.col("role") == "secret", has["identifier"]).when(F.col("role") == "identifier", has["secret"])
        .otherwise(has["identifier"] & has["secret"])
    )
    inside = F.coalesce(F.max(F.when(known, F.col("end"))).over(so_far) >= F.col("end"), F.lit(False))
    judged = parts.withColumn("reported", known | (linked & ~inside))
    return judged.where("reported").select("text_hash", "kind", "start", "end")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    rank = F.array_position(F.array(*[F.lit(kind) for kind in KINDS]), F.col("kind"))
    spans = find_secrets(docs).groupBy("text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(stored(spans, "secrets"), "text_hash", "left")
    rows = rows.withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*KNOWN))
    return rows.select("doc_id", *[count(kind) for kind in KNOWN], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
