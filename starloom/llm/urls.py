"""Allow or block URLs: curated rules first, mined token combinations for the rest.

A curated rule names a host, with all its subdomains, and the start of a
path; the longest fitting rule decides.  The URLs that rules decide are the
labelled examples from which frequent token combinations are mined.  A
combination that nearly always goes with ``block`` becomes a rule for the
URLs that no curated rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize

#: (verdict, host, start of the path)
CURATED = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
           ("allow", "com", "/fr/"), ("block", "com", "/de/"))
BLOCKED = "verdict=block"
#: Mined rules are sent to every task up to this many; more are matched by an ordinary join.
MOST_BROADCAST = 10_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, ASCII letters in lower case, and the path; both empty without ``://`` or for a NULL URL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest) + 1), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def curated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = CURATED) -> Column:
    """The longest fitting rule as ``(rule, verdict)``, or NULL."""
    fitting = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
               for v, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2]))]
    return F.coalesce(*fitting)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the labels of the host, and the words of the path with each number as ``#``."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host="), t))
    words = F.transform(F.split(F.regexp_replace(F.translate(path, _UPPER, _LOWER), "[0-9]+", "#"), "[^a-z#]+"),
                        lambda t: F.concat(F.lit("path="), t))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda t: ~t.endswith("=")))


def mine_rules(examples: DataFrame, support: float = 0.005, confidence: float = 0.9) -> DataFrame:
    """Token combinations that go with ``block``, from rows ``(tokens, verdict)``.

    Returns ``(rule_tokens, rule_confidence)``.  A combination must occur in
    at least a ``support`` share of the examples and be blocked in a
    ``confidence`` share of its occurrences.  One that only adds tokens to
    another rule is pruned, since it decides nothing new.
    """
    items = F.when(F.col("verdict") == "block", F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(examples.select(
        items.alias("items")))
    rules = (model.associationRules.where(F.array_contains("consequent", BLOCKED))
             .select(F.array_sort("antecedent").alias("rule_tokens"), F.col("confidence").alias("rule_confidence")))
    rules = materialize(rules, "url-rules")
    shorter = rules.select(F.col("rule_tokens").alias("part"))
    parts = F.transform(F.col("rule_tokens"), lambda t: F.array_remove("rule_tokens", t))
    wider = (rules.select("rule_tokens", F.explode(parts).alias("part")).join(shorter, "part", "left_semi")
             .select("rule_tokens").distinct())
    return rules.join(wider, "rule_tokens", "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows ``(url_key, tokens)`` that some rule fits, one row per key, found through an index of tokens.

    Each rule stands in the index under one token only, its rarest among the
    rules, and is checked in full where a URL holds that token.
    """
    known = rules.select("rule_tokens", F.explode("rule_tokens").alias("token"))
    common = known.groupBy("token").count()
    index = (known.join(common, "token").groupBy("rule_tokens")
             .agg(F.min(F.struct("count", "token"))["token"].alias("token")))
    index = materialize(index, "url-index")
    if index.count() <= MOST_BROADCAST:
        index = F.broadcast(index)
    held = urls.select("url_key", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    return (held.where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
            .groupBy("url_key").agg(F.min(F.array_join("rule_tokens", " ")).alias("mined_rule")))


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url",
               rules: Sequence[tuple[str, str, str]] = CURATED, support: float = 0.005,
               confidence: float = 0.9) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    ``rule`` is the curated rule that decided, or NULL; then ``mined_rule``
    tells which token combination blocked the URL, and NULL means allowed.
    Rows with equal URLs are judged alike; a NULL URL has an empty host and
    path and is allowed.  Without examples nothing is mined.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("_curated", curated_rule(F.col("host"), F.col("path"), rules))
    rows = materialize(rows.select(key, "host", "path", "_curated.rule", "_curated.verdict",
                                   url_tokens(F.col("host"), F.col("path")).alias("tokens")), "urls")
    mined = mine_rules(rows.where("verdict IS NOT NULL").select("tokens", "verdict"), support, confidence)
    # Many URLs share their tokens: each combination is matched once.
    open_urls = rows.where("verdict IS NULL").select(F.col("tokens").alias("url_key"), "tokens").distinct()
    blocked = match_rules(open_urls, mined).withColumnRenamed("url_key", "tokens")
    verdict = F.coalesce("verdict", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow"))
    return (rows.join(blocked, "tokens", "left")
            .withColumn("mined_rule", F.when(F.col("verdict").isNull(), F.col("mined_rule")))
            .select(key, "host", "path", "rule", verdict.alias("verdict"), "mined_rule"))
