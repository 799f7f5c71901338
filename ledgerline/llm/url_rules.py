"""Block and allow rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Every URL expands into the suffixes of its host at label boundaries, each
joined to the prefixes of its path at the lengths that rules have. The
expressions meet the rules on the first bytes of their SHA-256; the whole
digest then confirms a hit, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read, written

#: (verdict, host, path)
DEFAULT_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
NO_RULE = "allow"
PREFIX_HEX = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def rules_table(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rules], "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = NO_RULE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and
    all subdomains when the URL's path starts with the rule's path. The longest
    fitting rule wins; of rules that are the same expression, block wins. A null
    URL, or one without ``://``, has an empty host and path and fits only a rule
    for an empty host. Without a fitting rule ``rule`` is null and the verdict is
    ``default``. Columns of ``pages`` with the added names are replaced. All
    rows stay, repeated ones too.
    """
    rules = rules.select(F.lower("verdict").alias("verdict"), F.coalesce(F.lower("host"), F.lit("")).alias("host"),
                         F.coalesce("path", F.lit("")).alias("path"))
    keyed = (rules.groupBy("host", "path").agg(F.max("verdict").alias("_verdict"))  # "block" > "allow"
             .withColumn("_rule", F.concat("host", "path"))
             .select("_verdict", "_rule", _digest(F.concat_ws("\n", "host", "path")).alias("_full"))
             .withColumn("_short", F.substring("_full", 1, PREFIX_HEX)))
    # a path is short, so the lengths that rules have are few whatever their number
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())

    judged = pages.select(F.struct("*").alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths])
    prefixes = F.array_compact(prefixes.cast("array<string>"))
    places = judged.select("host", prefixes.alias("prefixes")).distinct()
    expressions = (places.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode("prefixes"))
                   .withColumn("_digest", _digest(F.concat_ws("\n", "suffix", "prefix"))))
    hits = (expressions.join(keyed, F.substring("_digest", 1, PREFIX_HEX) == F.col("_short"))
            .filter(F.col("_digest") == F.col("_full")))
    best = written(hits.groupBy("host", "prefixes").agg(  # as a table of its own, so that a common host can be split
        F.max_by(F.struct("_rule", "_verdict"), F.struct(F.length("_rule"), "_rule")).alias("best")))
    added = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("best._rule"),
             "verdict": F.coalesce("best._verdict", F.lit(default))}
    return (judged.withColumn("prefixes", prefixes).join(best, ["host", "prefixes"], "left")
            .select(*[F.col("page")[c].alias(c) for c in pages.columns if c not in added],
                    *[value.alias(name) for name, value in added.items()]))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the default rules on every row of ``pages``."""
    pages = read(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules_table(spark)).select("page_id", "host", "path", "rule", "verdict")
