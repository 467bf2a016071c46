"""Repair the turn structure of conversations by generalised LR parsing with weighted edits.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user turn and an assistant turn.  The turns of a damaged
conversation are read once, in order.  All ways to repair what was read so far
are kept together as stacks of parser states that share their lower parts.
Each turn may be kept, given another role, or deleted, and an empty turn may
be inserted before it.  Where two ways reach the same stack, only the cheaper
one stays (of equally cheap ones, that with the lesser audit text), so the
number of stacks is bounded by the grammar and not by the conversation.

Turns stream through a task in sorted order.  Texts are hashed and let go, so a
very long conversation costs a task about 100 bytes a turn.
"""

from __future__ import annotations

import functools
import hashlib
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starloom.llm.common import map_batches

# The role grammar, with h for what was said so far:
#   conversation -> (nothing) | h user assistant
#   h            -> (nothing) | system | h user assistant
# Symbols are the roles' initials.
_START, _SYSTEM, _HISTORY, _ASKED, _ANSWERED = range(5)
_SHIFT = {(_START, "s"): _SYSTEM, (_HISTORY, "u"): _ASKED, (_ASKED, "a"): _ANSWERED}
#: With this symbol next, so many states come off the stack and h goes on.
_REDUCE = {(_START, "u"): 0, (_SYSTEM, "u"): 1, (_ANSWERED, "u"): 3}
_ACCEPT = (_START, _ANSWERED)

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
_ROLES = (b"user", b"assistant")
_WHITE = b" \t\n\v\f\r"
#: After so many turns the audit texts written so far are put away and only their order is kept.
_CHUNK = 256

#: A parser state and the stack below it.
Stack = tuple[int, Any]


class _Way(NamedTuple):
    """One way to repair the turns read so far; the first three fields rank it."""

    cost: int
    rank: int
    audit: str
    earlier: tuple | None
    digest: Any


@functools.cache
def _advance(stack: Stack, symbol: str) -> Stack | None:
    """The stack after one more turn, or None if the grammar has no place for it."""
    while (stack[0], symbol) in _REDUCE:
        for _ in range(_REDUCE[stack[0], symbol]):
            stack = stack[1]
        stack = (_HISTORY, stack)
    state = _SHIFT.get((stack[0], symbol))
    return None if state is None else (state, stack)


def _written(way: _Way, stack: Stack, role: bytes, text: bytes) -> Any:
    """The digest of the repaired conversation after ``role:text`` was added; ``stack`` is the one before it."""
    digest = way.digest.copy()
    digest.update((b"" if stack[0] == _START else b"\n") + role + b":" + text)
    return digest


class Repair:
    """Finds the cheapest repair of one conversation whose turns are added in order."""

    def __init__(self) -> None:
        self._ways: dict[Stack, _Way] = {(_START, None): _Way(0, 0, "", None, hashlib.sha256())}
        self._turns = 0
        self._insert()

    def _insert(self) -> None:
        """Let every way go on with inserted turns as long as that reaches a stack more cheaply."""
        open_ = list(self._ways)
        while open_:
            stack = open_.pop()
            way = self._ways[stack]
            for role in _ROLES:
                after = _advance(stack, chr(role[0]))
                if after is None:
                    continue
                found = (way.cost + INSERT, way.rank, way.audit + "I")
                if after not in self._ways or found < self._ways[after][:3]:
                    self._ways[after] = _Way(*found, way.earlier, _written(way, stack, role, b""))
                    open_.append(after)

    def add(self, role: bytes, text: bytes, must_go: bool, cut_off: bool) -> None:
        """Read the next turn."""
        best: dict[Stack, tuple] = {}

        def offer(after: Stack | None, cost: int, edit: str, stack: Stack, way: _Way, new_role: bytes | None) -> None:
            if after is not None:
                found = (way.cost + cost, way.rank, way.audit + edit)
                if after not in best or found < best[after][:3]:
                    best[after] = (*found, way, stack, new_role)

        stays = CUT_OFF * cut_off
        for stack, way in self._ways.items():
            offer(stack, DELETE, "D", stack, way, None)
            if not must_go:
                offer(_advance(stack, role[:1].decode("latin-1")), stays, "K", stack, way, role)
                for other in _ROLES:
                    offer(_advance(stack, chr(other[0])), stays + REROLE, "R", stack, way, other)
        self._ways = {
            after: _Way(cost, rank, audit, way.earlier,
                        way.digest if new_role is None else _written(way, stack, new_role, text))
            for after, (cost, rank, audit, way, stack, new_role) in best.items()}
        self._turns += 1
        if self._turns % _CHUNK == 0:
            # All audits end with an edit of the same turn here, so none is the beginning of another
            # and their order can no longer change.
            order = {a: i for i, a in enumerate(sorted({(w.rank, w.audit) for w in self._ways.values()}))}
            self._ways = {s: _Way(w.cost, order[w.rank, w.audit], "", (w.earlier, w.audit), w.digest)
                          for s, w in self._ways.items()}
        self._insert()

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and the digest of the repaired ``role:text`` lines."""
        way = min((w for s, w in self._ways.items() if s[0] in _ACCEPT), key=lambda w: w[:3])
        parts, earlier = [way.audit], way.earlier
        while earlier is not None:
            earlier, part = earlier
            parts.append(part)
        return way.cost, "".join(reversed(parts)), way.digest.hexdigest()


class _Conversation:
    """Counts the faults of one conversation and repairs it."""

    def __init__(self) -> None:
        self.repair = Repair()
        self.seen: set[bytes] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.last = self.initial = None
        self.turns = 0

    def add(self, turn: int | None, role: bytes, text: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        said = text.rstrip(_WHITE)
        mark = hashlib.blake2b(b"%d:%b%b" % (len(role), role, text), digest_size=16).digest()
        blank = not said
        duplicate = not blank and mark in self.seen
        truncated = not blank and not duplicate and said[-1:] not in (b".", b"!", b"?")
        self.seen.add(mark)
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in (b"su", b"ua", b"au")
        self.initial = initial
        self.repair.add(role, text, blank or duplicate, truncated)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.result())


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_RESULT = [*_COUNTS, "audit", "repaired_sha256"]


def _in_order(turns: DataFrame) -> DataFrame:
    blank = F.lit(" ")
    return turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"),
                        F.coalesce("text", blank).alias("text"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of every conversation and its cheapest repair, one row per ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns follow ``turn`` with NULLs first, and those with equal
    numbers follow role and text.  A NULL role or text counts as one space.

    Each turn counts for its first fault: ``blank``, ``duplicate`` (role and
    text stood earlier in the conversation) or ``truncated`` (no closing
    ``.``, ``!`` or ``?``).  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbouring roles that may not follow each other.

    ``audit`` spells the edits in order: K keeps a turn (free), R makes it a
    user's or assistant's (1), D deletes it (2; required for blank and
    duplicate turns), I inserts an empty one (5).  A truncated turn that stays
    costs 5 more.  ``repaired_sha256`` digests the repaired ``role:text``
    lines; :func:`repaired_turns` gives the turns themselves.

    Ids of ``conversations`` without any turn get zeros and an empty audit.
    """

    def run(batches):
        current, key, started = None, None, False
        for b in batches:
            out: dict[str, list] = {c: [] for c in ["conv_id", *_RESULT]}

            def close() -> None:
                for name, value in zip(out, (key, *current.row())):
                    out[name].append(value)

            for conv_id, turn, role, text in zip(b["conv_id"], b["turn"], b["role"], b["text"]):
                if not started or conv_id != key:
                    if started:
                        close()
                    current, key, started = _Conversation(), conv_id, True
                current.add(turn, role, text)
            yield out
        if started:
            yield {c: [v] for c, v in zip(["conv_id", *_RESULT], (key, *current.row()))}

    key_type = dict(turns.dtypes)["conv_id"]
    ordered = _in_order(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    repairs = map_batches(ordered, run, f"conv_id {key_type}, {', '.join(f'{c} bigint' for c in _COUNTS)}, "
                                        "audit string, repaired_sha256 string")
    if conversations is None:
        return repairs
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    nothing = hashlib.sha256().hexdigest()
    return (ids.join(repairs, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in _COUNTS],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256")))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``position`` from 0, ``role``, ``text`` and ``edit``.

    ``repairs`` is the result of :func:`repair_conversations` on the same
    turns.  Inserted turns have an empty text.  Conversations of which nothing
    stays have no rows.
    """
    numbered = _in_order(turns).withColumn(
        "_n", F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text")))
    upto = W.partitionBy("_id").orderBy("_at")
    stays = F.col("edit") != "D"
    edits = (repairs.select(F.col("conv_id").alias("_id"), F.posexplode(F.split("audit", "")).alias("_at", "edit"))
             .filter("edit <> ''")
             .withColumn("_row", F.sum((F.col("edit") != "I").cast("int")).over(upto))
             .withColumn("_place", F.sum(stays.cast("int")).over(upto) - 1)
             .withColumn("_all", F.sum(stays.cast("int")).over(W.partitionBy("_id")))
             .filter(stays))
    # An odd number of turns starts with the system's; from there on users and assistants take turns.
    role = F.when((F.col("_place") - F.col("_all") % 2) % 2 == 0, "user").otherwise("assistant")
    same = F.col("_id").eqNullSafe(F.col("conv_id")) & (F.col("_row") == F.col("_n")) & (F.col("edit") != "I")
    return edits.join(numbered, same, "left").select(
        F.col("_id").alias("conv_id"), F.col("_place").cast("bigint").alias("position"),
        F.when(F.col("edit") == "K", F.col("role")).otherwise(role).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit")
