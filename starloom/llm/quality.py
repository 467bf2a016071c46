"""Reject low-quality documents by rules whose cutoffs are certified on labelled documents.

A rule rejects a document when one of its measures, times the rule's weight,
exceeds a cutoff that all rules share.  The cutoff is not chosen by hand.
Within each language, documents labelled good form the holdout.  Starting from
the most lenient value of a fixed grid, the cutoff is lowered as long as an
exact binomial upper bound shows that all rules together falsely reject no more
than ``max_false_rejection``.  Testing the grid in this fixed order needs no
correction; the languages are corrected for by dividing ``error`` among them.
A language with too few labels for any cutoff of its own takes the one that is
certified on the good documents of all languages.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import append_columns, text_of
from starloom.session import materialize

_SPACE = " \t\n\v\f\r"
_SYMBOL = re.compile(r"[#*$%&|<>]")
#: Measures that a rule may reject by, each between 0 and 1, with their weights: prose has few
#: capitals and hardly a symbol, so a small share of these says as much as many repeats.
RULES = {"symbol_share": 10.0, "capital_share": 2.0, "repeat_share": 1.0, "line_copy_share": 1.0}
#: Cutoffs that are tried, as steps of 1 / GRID from 1 downwards.
GRID = 40
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    total = covered = 0
    for i, w in enumerate(windows):
        if often[w] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def measure(raw: bytes | None) -> dict[str, int | float]:
    """Counts and rule measures of one text given as UTF-8 bytes."""
    raw = raw or b""
    text = text_of(raw)
    words = raw.split()
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    copies = len(lines) - len(set(lines))
    symbols = len(_SYMBOL.findall(text))
    repeats = repeated_words(words)
    chars = len(text) - sum(map(text.count, _SPACE))
    capitals = len(re.findall("[A-Z]", text))
    return {"n_words": n, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": copies, "n_repeat_words": repeats,
            "symbol_share": symbols / max(1, chars), "capital_share": capitals / max(1, chars),
            "repeat_share": repeats / max(1, n), "line_copy_share": copies / max(1, len(lines))}


def measure_documents(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The columns ``carry`` of every row with the measures of its ``text``."""

    def compute(texts: list[bytes | None]) -> dict[str, list]:
        found = [measure(raw) for raw in texts]
        return {m: [f[m] for f in found] for m in (*BASE, *RULES)}

    schema = ", ".join([*(f"{m} bigint" for m in BASE), *(f"{m} double" for m in RULES)])
    own = list(dict.fromkeys([*carry, "text"]))
    measured = append_columns(docs.select(*own), compute, schema)
    return measured if "text" in carry else measured.drop("text")


def upper_bound(rejected: int, of: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a rejection rate, wrong with chance ``error`` at most."""
    if rejected >= of:
        return 1.0
    logs = [math.lgamma(of + 1) - math.lgamma(k + 1) - math.lgamma(of - k + 1) for k in range(rejected + 1)]
    low, high = rejected / of, 1.0
    for _ in range(50):
        p = (low + high) / 2
        tail = sum(math.exp(c + k * math.log(p) + (of - k) * math.log1p(-p)) for k, c in enumerate(logs)) if p < 1 else 0
        low, high = (p, high) if tail > error else (low, p)
    return high


def certify(over: dict[int, int], of: int, limit: float, error: float) -> float | None:
    """The lowest certified cutoff; ``over`` counts good documents by the grid step their measure exceeds last."""
    cutoff, rejected = None, 0
    for step in range(GRID - 1, 0, -1):
        rejected += over.get(step, 0)
        if rejected > limit * of or upper_bound(rejected, of, error) > limit:
            break
        cutoff = step / GRID
    return cutoff


def fit_cutoffs(measures: DataFrame, labels: DataFrame, max_false_rejection: float = 0.04,
                error: float = 0.05) -> dict[str | None, float]:
    """Certified cutoffs by language from rows ``(doc_id, lang, measures)`` and ``(doc_id, quality)``.

    The key None stands for all languages that are not listed.  Only counts
    per language and grid step reach the driver.
    """
    good = labels.where("quality = 1").select("doc_id").where("doc_id IS NOT NULL").distinct()
    held = measures.join(good, "doc_id", "left_semi").withColumn("lang", F.coalesce("lang", F.lit("")))
    # Fewer good documents than this cannot certify anything, even if a rule rejects none of them.
    enough = next(n for n in range(1, 10**6) if upper_bound(0, n, error / 2) <= max_false_rejection)
    largest = [r["lang"] for r in held.groupBy("lang").count().where(F.col("count") >= enough)
               .orderBy(F.desc("count"), "lang").collect()]
    stratum = F.when(F.col("lang").isin(largest), F.col("lang")) if largest else F.lit(None).cast("string")
    # A document breaks a rule at the cutoffs step / GRID for every step below its largest weighted measure * GRID.
    worst = F.least(F.lit(1.0), F.greatest(*[F.col(r) * weight for r, weight in RULES.items()]))
    counts = (held.groupBy(stratum.alias("stratum"), (F.ceil(worst * GRID) - 1).cast("int").alias("step"))
              .count().collect())
    pooled: Counter[int] = Counter()
    table: dict[str, Counter[int]] = {name: Counter() for name in largest}
    for r in counts:
        pooled[r["step"]] += r["count"]
        if r["stratum"] is not None:
            table[r["stratum"]][r["step"]] += r["count"]
    # The error is shared only by the pool and the languages whose labels could certify a cutoff at all.
    able = [name for k, name in enumerate(largest)
            if upper_bound(0, table[name].total(), error / (k + 2)) <= max_false_rejection]
    cutoffs = {name: certify(over, over.total(), max_false_rejection, error / (len(able) + 1))
               for name, over in [(None, pooled), *((name, table[name]) for name in able)]}
    return {name: cutoff for name, cutoff in cutoffs.items() if cutoff is not None}


def judge(docs: DataFrame, labels: DataFrame, carry: list[str] | None = None, max_false_rejection: float = 0.04,
          error: float = 0.05) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` marks texts under 50 words or with over half of their
    words in repeated windows; ``rejected_by`` lists the certified rules that
    a document breaks.  NULL and empty texts have no words and fail.  A NULL
    language is the empty one.  Repeated rows are judged alike; labels
    without a document are ignored.
    """
    carry = carry or ["doc_id"]
    own = list(dict.fromkeys(["doc_id", "lang", *carry]))
    measures = materialize(measure_documents(docs, own), "quality")
    cutoffs = fit_cutoffs(measures, labels, max_false_rejection, error)
    lang = F.coalesce("lang", F.lit(""))
    cutoff = F.lit(cutoffs.get(None)).cast("double")
    for name in sorted(k for k in cutoffs if k is not None):
        cutoff = F.when(lang == name, F.lit(cutoffs[name])).otherwise(cutoff)
    broken = [F.when(F.col(rule) * weight > cutoff, F.lit(rule)) for rule, weight in RULES.items()]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measures.withColumn("rejected_by", F.array_compact(F.array(*broken))).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.size("rejected_by") == 0))
            .select(*carry, *BASE, "base_failed", "kept", "rejected_by"))


def keep_good(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.04, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    whole = docs.select("doc_id", "lang", "text", F.struct(*docs.columns).alias("document"))
    return judge(whole, labels, ["document"], max_false_rejection, error).where("kept").select("document.*")
