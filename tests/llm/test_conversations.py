"""Conversation repair against an exhaustive search, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from starloom.llm.conversations import Repair, repair_conversations, repaired_turns

LEGAL = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def cheapest(turns):
    """Try every sequence of edits that costs no more than deleting all turns."""
    found = []

    def go(i, cost, audit, roles, lines):
        if cost > 2 * len(turns):
            return
        if i == len(turns):
            if LEGAL.fullmatch(roles):
                found.append((cost, audit, "\n".join(lines)))
        else:
            role, text, must_go, cut = turns[i]
            go(i + 1, cost + 2, audit + "D", roles, lines)
            if not must_go:
                go(i + 1, cost + 5 * cut, audit + "K", roles + (role[:1] or "?"), [*lines, f"{role}:{text}"])
                for r in ("user", "assistant"):
                    go(i + 1, cost + 1 + 5 * cut, audit + "R", roles + r[0], [*lines, f"{r}:{text}"])
        for r in ("user", "assistant"):
            go(i, cost + 5, audit + "I", roles + r[0], [*lines, f"{r}:"])

    go(0, 0, "", "", [])
    cost, audit, text = min(found)
    return cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_cheapest_repair_equals_exhaustive_search():
    rng = random.Random(5)
    for _ in range(400):
        turns = [(rng.choice(["system", "user", "assistant", "user", "assistant", " ", ""]), str(i),
                  rng.random() < 0.15, rng.random() < 0.2) for i in range(rng.randrange(6))]
        repair = Repair()
        for role, text, must_go, cut in turns:
            repair.add(role.encode(), text.encode(), must_go, cut)
        assert repair.result() == cheapest(turns), turns


def test_long_conversation_has_the_same_repair_in_chunks(monkeypatch):
    rng = random.Random(6)
    turns = [(rng.choice([b"system", b"user", b"assistant"]), b"x%d" % i, rng.random() < 0.1, rng.random() < 0.1)
             for i in range(3000)]
    results = []
    for chunk in (1, 256, 10**9):
        monkeypatch.setattr("starloom.llm.conversations._CHUNK", chunk)
        repair = Repair()
        for turn in turns:
            repair.add(*turn)
        results.append(repair.result())
    assert results[0] == results[1] == results[2]


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Well"), (2, 4, "assistant", " \t"),
        (3, None, None, None), (3, None, "user", None),
        (4, 0, "system", "Be brief."), (4, 1, "assistant", "One."), (4, 2, "user", "Two."), (4, 3, "user", "Three."),
        (None, 0, "user", "Lone."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("audit", F.lit(1)).repartition(5)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, None)], "conv_id bigint")
    repairs = repair_conversations(turns, ids)
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert len(got) == 6
    assert got[1][:7] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[2][:7] == (2, 1, 1, 1, 2, 8, "DDDD")
    assert got[3][:7] == (0, 2, 0, 0, 1, 4, "DD")
    assert got[4][:7] == (0, 0, 0, 0, 2, 2, "RKKR")
    assert got[5] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    lines = {}
    for r in repaired_turns(turns, repairs).orderBy("conv_id", "position").collect():
        assert r.position == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for conv_id, row in got.items():
        assert hashlib.sha256("\n".join(lines.get(conv_id, [])).encode()).hexdigest() == row[-1]


def test_no_turns_at_all(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_conversations(spark, sf_dir):
    turns = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    repairs = repair_conversations(turns)
    kept = {}
    for r in repaired_turns(turns, repairs).orderBy("conv_id", "position").collect():
        kept.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in repairs.collect():
        assert hashlib.sha256("\n".join(kept.get(r.conv_id, [])).encode()).hexdigest() == r.repaired_sha256
