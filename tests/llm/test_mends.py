"""Account numbers before other capitals, cutoffs for any number of languages, and clashing names in the mix."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from starloom.llm import mixing, near_copies, pii, quality


def test_account_numbers_end_before_what_follows():
    # The published example number, followed by what people write next to it.
    number = "GB82 WEST 1234 5698 7654 32"
    for after in ("", ", thanks", " BIC ABCDEF12", " OK", " 2024", " DE89 3704 0044 0532 0130 00"):
        text = f"My account is {number}{after}"
        spans = [text[s:e] for s, e in pii.account_numbers(text)]
        assert spans[0] == number and len(spans) == 1 + after.startswith(" DE89")
    assert pii.account_numbers("GB83 WEST 1234 5698 7654 32 OK") == []
    assert pii.account_numbers("AA11 " * 20_000) == []


def test_every_language_with_enough_labels_has_a_cutoff(spark):
    languages = 70
    rows = spark.range(languages * 200).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("l"), F.col("id") % languages).alias("lang"),
        *[F.lit(0.01).alias(rule) for rule in quality.RULES])
    few = rows.limit(3).withColumn("lang", F.lit("rare"))
    labels = rows.select("doc_id", F.lit(1).alias("quality"))
    cutoffs = quality.fit_cutoffs(rows.union(few), labels)
    assert set(cutoffs) == {None, *(f"l{i}" for i in range(languages))}


def test_the_mix_keeps_columns_and_shuffles_its_shards(spark):
    rows = [(i, f"word{i} " * 5, "ab"[i % 2], i, f"b{i}", None, i) for i in range(400)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, position int, starts string, before int, target int")
    for r in mixing.plan_mix(docs).collect():
        assert (r.position, r.starts, r.before) == (r.doc_id, f"b{r.doc_id}", None)
    taken = [[(r.mix_shard, r.doc_id, r.text) for r in mixing.mixed_documents(docs).coalesce(1).collect()]
             for _ in range(2)]
    assert collections.Counter(taken[0]) == collections.Counter(taken[1])
    assert {r.position for r in mixing.mixed_documents(docs).collect()} <= set(range(400))
    first = [i for shard, i, _ in mixing.mixed_documents(docs.coalesce(1)).select("mix_shard", "doc_id", "text").collect()
             if shard == 0]
    assert first != sorted(first)


def test_a_large_group_of_near_copies_has_the_links_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SETS", 16)
    r = random.Random(2)
    base = [f"w{r.randrange(10**6)}" for _ in range(300)]
    texts = []
    for i in range(150):
        # Made-up copies with one to six changed words, some of them too far apart to be linked.
        words = list(base)
        for at in r.sample(range(300), r.randrange(1, 7)):
            words[at] = f"x{i}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{r.randrange(10**6)}" for _ in range(60)) for _ in range(60)]
    sets = [set(near_copies.shingles(t.encode()).tolist()) for t in texts]
    links = [sum(a is not b and 5 * len(a & b) >= 4 * len(a | b) for b in sets) for a in sets]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {row.doc_id: row for row in near_copies.join_near_copies(docs).collect()}
    assert [got[i].n_links for i in range(len(texts))] == links
    assert {got[i].class_id for i in range(150) if links[i]} == {0}
    assert sum(row.is_kept for row in got.values()) == 1 + links.count(0) and links.count(0) < 90
