"""URL allow and block rules, matched by a sort-merge range join."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.storage import read_table, stored

#: (host, path, verdict): a rule covers the host, all its subdomains and all paths that begin so.
RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)

#: URLs that are swept together with one copy of the rules, at least; more if there are many rules.
SWEEP_ROWS = 1_000_000


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    known = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    after = F.substring(url, F.instr(url, "://") + 3, F.char_length(url))
    host, path = (F.regexp_extract(after, r"(?s)^([^/?#]*)([^?#]*)", part) for part in (1, 2))
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(known, host).otherwise(""), F.when(known, path).otherwise("")


def canonical_key(host: Column, path: Column) -> Column:
    """``com.example.www`` and a separator that sorts before all others, then the path.

    All paths that begin like a rule's have keys that begin like the rule's: one interval.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("\u0000"), path)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def _nested(rules: DataFrame) -> DataFrame:
    """Each rule's interval start with ``stack``: the rules open there, outermost first, itself last."""
    keyed = rules.select(
        canonical_key(F.col("host"), F.col("path")).alias("key"), F.concat("host", "path").alias("rule"), "verdict"
    ).groupBy("key").agg(F.min(F.struct("verdict", "rule")).alias("own"))  # "allow" wins over "block"
    entry = F.struct(F.char_length("outer").alias("length"), F.col("outer"), "own.rule", "own.verdict")
    begins = keyed.select("key", F.explode(F.sequence(F.instr("key", "\u0000"), F.char_length("key"))).alias("n"))
    begins = begins.select("key", F.expr("left(key, n)").alias("outer"))
    stacks = begins.join(keyed.select(F.col("key").alias("outer"), "own"), "outer")
    return stacks.groupBy("key").agg(F.sort_array(F.collect_list(entry)).alias("stack"))


def match_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    A URL has one key for its host and one for each parent domain. Keys and rules are sorted
    together; the last rule that starts at or before a key carries the stack of the rules open
    there, and the innermost that the key begins with covers it. The longest rule over all of a
    URL's keys decides, the longer host if two are equally long; without one, ``default`` does.

    URLs are spread over groups, each swept with its own copy of the rules. Groups are large enough
    for the copies to add at most a quarter to the rows. No host or domain is gathered in one task.

    Null URLs and those without ``://`` have an empty host and path and no rule. Repeated rows are
    returned as often; other columns are ignored.
    """
    host, path = url_parts()
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    starts = stored(_nested(rules), "url-rules")
    groups = 1 + urls.count() // max(SWEEP_ROWS, 4 * starts.count())
    levels = F.size(F.split("host", r"\."))
    keys = urls.select(
        "*", F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(groups)).alias("group"), levels.alias("levels"),
        F.explode(F.sequence(F.lit(1), levels)).alias("level"),
    ).withColumn("key", canonical_key(F.expr("substring_index(host, '.', -level)"), F.col("path")))
    copies = starts.select("key", "stack", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))).alias("group"))
    both = keys.unionByName(copies, allowMissingColumns=True)
    sweep = Window.partitionBy("group").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = both.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("stack is null")
    around = F.filter("open", lambda rule: F.startswith(F.col("key"), rule["outer"]))
    found = swept.withColumn("hit", F.try_element_at(around, F.lit(-1)))
    best = F.when(F.col("hit").isNotNull(), F.struct(F.char_length("hit.rule").alias("length"), "level", "hit.rule", "hit.verdict"))
    judged = found.groupBy("page_id", "host", "path", "levels").agg(F.max(best).alias("best"), F.count("*").alias("n"))
    repeated = judged.select("*", F.explode(F.array_repeat(F.lit(0), (F.col("n") / F.col("levels")).cast("int"))))
    return repeated.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The deciding rule and the verdict of every page."""
    return match_rules(read_table(spark, sf_dir, "pages").select("page_id", "url"), rule_table(spark, RULES))
