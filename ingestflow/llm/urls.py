"""URL filter: rules by host and path, and gradient-boosted trees for the URLs that no rule covers.

The trees see how a URL is written: its length and depth, the shares of digits and other marks, the entropy of
its characters, how many parameters it has, and how its host's suffix fared among labelled URLs. They are
trained on the URLs that a rule has labelled.

A suffix that was only ever blocked, or only ever allowed, says more about the rules than about its hosts. Such a suffix
counts as unknown, and half of the training URLs have theirs hidden, so the trees learn to judge these by the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators.compute import bounded_broadcast
from ingestflow.session import land
from ingestflow.sources.tables import read_table


class Rule(NamedTuple):
    """``verdict`` (allow or block) for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


EXAMPLE_RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
                 Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))
FEATURES = ("length", "host_length", "host_labels", "depth", "digits", "marks", "capitals", "entropy", "parameters",
            "longest_segment", "suffix_length", "suffix_blocked")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PRINTED = [chr(c) for c in range(33, 127)]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for a null URL or one without ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return pages.withColumn("host", F.translate(host, _UPPER, _LOWER)).withColumn(
        "path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def with_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` (such as ``example.com/en/``) and its ``verdict``: the longest that fits, or null."""
    def fits(rule: Rule) -> Column:
        host = F.col("host")
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)

    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    first = F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias(
        "verdict"))) for r in ranked], F.lit(None).cast("struct<rule:string,verdict:string>"))
    return pages.withColumn("_rule", first).select("*", "_rule.rule", "_rule.verdict").drop("_rule")


def with_lexical_features(pages: DataFrame) -> DataFrame:
    """Add the features that one URL gives alone, and ``suffix``, the last label of its host."""
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)

    def share(marked: str) -> Column:
        return F.regexp_count(url, F.lit(marked)) / F.greatest(size, F.lit(1))

    counts = F.transform(F.array(*map(F.lit, _PRINTED)), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    shares = F.transform(F.filter(counts, lambda n: n > 0), lambda n: n / size)
    return pages.withColumns({
        "length": size, "host_length": F.length("host"), "host_labels": F.size(F.split("host", r"\.")),
        "depth": F.regexp_count("path", F.lit("/[^/]")), "digits": share("[0-9]"), "marks": share(r"[^A-Za-z0-9/]"),
        "capitals": share("[A-Z]"),
        "entropy": F.aggregate(shares, F.lit(0.0), lambda a, p: a - p * F.log2(p)),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+")),
        "longest_segment": F.array_max(F.transform(F.split("path", "/"), lambda s: F.length(s))),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules: Sequence[Rule], sample: int = 20_000, trees: int = 10) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for each row of ``pages`` (``page_id``, ``url``).

    ``verdict`` is the rule's, or else ``block`` when the trees' probability ``score`` is over one half. The
    trees learn from at most ``sample`` URLs with a rule, up to half of them for each verdict, picked by hash; suffixes are
    counted over all URLs with a rule. With none of either verdict, URLs without a rule get the only verdict seen, or
    ``allow``. Null URLs are judged as empty ones.
    """
    known = with_lexical_features(with_rule(with_host_and_path(pages.select("page_id", "url")), rules))
    ruled = known.filter("rule is not null").withColumn("label", (F.col("verdict") == "block").cast("double"))
    allowed, blocked = (ruled.filter(F.col("label") == v).orderBy(F.xxhash64("url", "page_id")).limit(sample // 2) for v in (0, 1))
    labelled = allowed.unionByName(blocked).cache()
    seen = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    result = ["page_id", "host", "path", "rule"]
    if len(seen) < 2:
        only = F.lit("block" if 1.0 in seen else "allow")
        return known.select(*result, F.coalesce("verdict", only).alias("verdict"), F.lit(None).cast("double").alias("score"))
    rates = ruled.groupBy("suffix").agg(F.avg("label").alias("_rate")).filter("_rate > 0 and _rate < 1")
    suffixes = bounded_broadcast(land(rates, "url-suffixes"))

    def vectors(df: DataFrame, hidden: Column = F.lit(False)) -> DataFrame:
        full = df.join(suffixes, "suffix", "left").withColumn("suffix_length", F.length("suffix")).withColumn(
            "suffix_blocked", F.when(hidden, 0.5).otherwise(F.coalesce("_rate", F.lit(0.5))))
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(full)

    # Both verdicts weigh the same, so a URL that looks like neither scores near one half.
    weight = F.when(F.col("label") == 1, 0.5 / seen[1.0]).otherwise(0.5 / seen[0.0]) * sum(seen.values())
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7, weightCol="weight").fit(
        vectors(labelled, F.pmod(F.xxhash64("page_id", "url"), 2) == 0).select("features", "label", weight.alias("weight")))
    labelled.unpersist()
    score = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(vectors(known)).select(*result, F.coalesce(
        "verdict", F.when(score > 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every URL of the ``pages`` table by the example rules and trees trained on them."""
    return judge_urls(read_table(spark, folder, "pages"), EXAMPLE_RULES)
