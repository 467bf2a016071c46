"""Find benchmark items that documents contain, word for word or reworded.

Meaning is compared in a latent space: items are cut into passages of
:data:`WINDOW` words, weighted by TF-IDF and decomposed by a randomised singular
value decomposition.  The space proposes every place of a document that comes
close to a passage, and a document contains an item if a run of its words as
long as the item comes closer than :data:`ALIKE` and holds enough of the item's
words, in whatever order they stand.

Copies must not depend on how well the space holds a short item.  So places that
hold enough of an item's telling words, its rarest third, close together and
enough of all its words in order are proposed too.  The space rejects them
unless they hold almost every word in order, :data:`COPIED` of them.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import map_batches, tree_sum

WINDOW = 16
#: Shares of an item's words, in order, and of its telling words that a leak must hold.
LEAST_COMMON, LEAST_ANSWER = 0.6, 0.6
#: Share of an item's words, in order, that makes a copy whatever the latent space says.
COPIED = 0.9
#: Cosine at which the latent space proposes a place for a passage, and at which it takes a run for the item.
PROPOSED, ALIKE = 0.5, 0.7
#: Items are searched in blocks of so many passages, each with a latent space of its own.
BLOCK = 2048
RANK = 256
REMEMBERED = 400_000
_MARKS = string.punctuation.encode()


def normal(word: bytes) -> bytes:
    """A word as it is compared: A to Z in lower case, without ASCII punctuation at its ends."""
    return word.strip(_MARKS).lower()


def split_words(raw: bytes | None) -> list[bytes]:
    return (raw or b"").split()


class _Terms(dict):
    """Raw word to term number; -1 for words that no item uses."""

    def __init__(self, numbers: dict[bytes, int]) -> None:
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: bytes) -> int:
        term = self.numbers.get(normal(word), -1)
        if len(self) < REMEMBERED:
            self[word] = term
        return term

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class Item:
    """One benchmark item as term numbers, with the terms that tell it from others."""

    item_id: int | None
    terms: list[int]
    answer: set[int] = field(default_factory=set)


@dataclass
class Index:
    """A block of items: weighted latent vectors of the terms, and the items' passages in that space.

    ``space`` ends with a row of zeros, which stands for words that no item uses.
    """

    numbers: dict[bytes, int]
    unknown: float
    space: np.ndarray
    passages: np.ndarray
    owner: np.ndarray
    items: list[Item]


def _starts(n: int, step: int) -> list[int]:
    """Starts of passages that cover ``n`` words, the last one ending with the text."""
    return [*range(0, max(1, n - WINDOW), step), *([n - WINDOW] if n > WINDOW else [])]


def _passages(items: list[Item]) -> tuple[list[list[int]], np.ndarray]:
    found = [(i, item.terms[s:s + WINDOW]) for i, item in enumerate(items)
             for s in _starts(len(item.terms), WINDOW)]
    return [p for _, p in found], np.array([i for i, _ in found], np.int64)


def document_frequencies(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """Documents in all, and documents that hold each term, over all of ``docs``."""

    def run(batches):
        terms, held, seen = _Terms(numbers), np.zeros(len(numbers), np.int64), 0
        for batch in batches:
            for raw in batch["_text"]:
                found = np.unique(terms.of(list(set(split_words(raw)))))
                held[found[found >= 0]] += 1
                seen += 1
        yield {"part": [np.append(held, seen).tobytes()]}

    def add(total: bytes | None, part: bytes) -> bytes:
        return part if total is None else (np.frombuffer(total, np.int64) + np.frombuffer(part, np.int64)).tobytes()

    total = np.frombuffer(tree_sum(map_batches(docs.select("_text"), run, "part binary"), add)
                          or np.zeros(len(numbers) + 1, np.int64).tobytes(), np.int64)
    return int(total[-1]), total[:-1]


def latent_space(passages: DataFrame, weights: np.ndarray, rank: int = RANK, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix whose rows are ``passages`` (arrays of term numbers).

    Each task multiplies its own rows with the current basis and returns the
    product summed over them; a few rounds sharpen a random start.
    """
    n = len(weights)
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((n, min(rank, n))))[0]

    def add(total: bytes | None, part: bytes) -> bytes:
        return part if total is None else (np.frombuffer(total) + np.frombuffer(part)).tobytes()

    for _ in range(rounds):
        shared = passages.sparkSession.sparkContext.broadcast((weights, basis))

        def run(batches, shared=shared):
            w, v = shared.value
            out = np.zeros(v.shape)
            for batch in batches:
                for terms in batch["terms"]:
                    t = np.array(terms, np.int64)
                    row = (w[t, None] * v[t]).sum(axis=0)
                    np.add.at(out, t, w[t, None] * row)
            yield {"part": [out.tobytes()]}

        product = np.frombuffer(tree_sum(map_batches(passages, run, "part binary"), add)).reshape(basis.shape)
        basis = np.linalg.qr(product)[0]
    return basis.astype(np.float32)


def build_indexes(docs: DataFrame, benchmark: DataFrame, item: str = "item_id",
                  text: str = "text") -> Iterator[Index]:
    """One index for each block of items; items without a word are left out."""
    spark = docs.sparkSession
    block: list[tuple[int | None, list[bytes]]] = []
    size = 0

    def finish() -> Index:
        numbers: dict[bytes, int] = {}
        items = [Item(i, [numbers.setdefault(w, len(numbers)) for w in words]) for i, words in block]
        total, held = document_frequencies(docs, numbers)
        weights = np.log((total + 1) / (held + 1)) + 0.1
        for it in items:
            ranked = sorted(set(it.terms), key=lambda t: (-weights[t], t))
            it.answer = set(ranked[:math.ceil(len(ranked) / 3)])
        passages, owner = _passages(items)
        table = spark.createDataFrame([(p,) for p in passages], "terms array<bigint>")
        space = latent_space(table, weights)
        space = np.vstack([weights[:, None] * space, np.zeros((1, space.shape[1]))]).astype(np.float32)
        flat = np.array([space[p].sum(axis=0) for p in passages])
        length = np.linalg.norm(flat, axis=1, keepdims=True) + 1e-9
        return Index(numbers, math.log((total + 1) / 2) + 0.1, space,
                     (flat / length).astype(np.float32), owner, items)

    for r in benchmark.select(F.col(item), F.col(text).cast("binary").alias("_text")).toLocalIterator():
        words = [w for w in map(normal, split_words(r["_text"])) if w]
        if words:
            block.append((r[item], words))
            size += len(_starts(len(words), WINDOW))
        if size >= BLOCK:
            yield finish()
            block, size = [], 0
    if block:
        yield finish()


def common_subsequence(item: list[int], place: list[int]) -> int:
    """Length of the longest common subsequence, one machine operation per word of ``place`` and item chunk."""
    at: dict[int, int] = {}
    for i, t in enumerate(item):
        at[t] = at.get(t, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for t in place:
        hit = free & at.get(t, 0)
        free = (free + hit | free - hit) & full
    return len(item) - free.bit_count()


def room(words: int) -> int:
    """Words of a document among which an item of ``words`` words is looked for."""
    return 2 * words + WINDOW


class Searcher:
    """Finds the items of one index in texts."""

    def __init__(self, index: Index) -> None:
        self.index = index
        self.terms = _Terms(index.numbers)
        self.room = np.array([room(len(it.terms)) for it in index.items])
        self.needed = np.array([next(k for k in range(1, len(it.answer) + 1) if k / len(it.answer) >= LEAST_ANSWER)
                                for it in index.items])
        # The items that each term tells, one term after the other.
        tells = sorted((t, i) for i, it in enumerate(index.items) for t in it.answer)
        self.told = np.array([i for _, i in tells], np.int64)
        self.first = np.searchsorted([t for t, _ in tells], np.arange(len(index.numbers) + 1))
        self.words = [set(it.terms) for it in index.items]
        # The most that a term adds to the product with any passage.
        self.pull = (index.space @ index.passages.T).max(axis=1).clip(0).astype(np.float64)
        whole = np.array([index.space[it.terms].sum(axis=0) for it in index.items])
        self.whole = whole / (np.linalg.norm(whole, axis=1, keepdims=True) + 1e-9)

    def leaks(self, raw: bytes | None) -> list[tuple[int | None, float, float, float]]:
        """``(item_id, cosine, common share, answer share)`` of each item that the text contains."""
        terms = self.terms.of(split_words(raw))
        best: dict[int, tuple[float, float, int]] = {}
        for i, low, high in self._places(terms):
            found = self._best_run(i, low, terms[low:high].tolist())
            if found and found > best.get(i, (0.0, 0.0, 0)):
                best[i] = found
        leaks = {}
        for i, (common, answer, at) in best.items():
            cosine = self._closest_run(i, terms[at:at + self.room[i]])[0]
            if common >= COPIED or cosine >= ALIKE:
                leaks[i] = (cosine, common, answer)
        for i, low, high in self._alike(terms):
            item, words = self.index.items[i], self.words[i]
            if i in best and best[i][0] >= COPIED or not self._holds_enough(words, terms[low:high]):
                continue
            cosine, at = self._closest_run(i, terms[low:high])
            run = terms[low:high][at:at + len(item.terms)]
            if cosine >= ALIKE and cosine > leaks.get(i, (0.0,))[0] and self._holds_enough(words, run):
                run = run.tolist()
                leaks[i] = (cosine, common_subsequence(item.terms, run) / len(item.terms),
                            len(item.answer.intersection(run)) / len(item.answer))
        return [(self.index.items[i].item_id, *evidence) for i, evidence in sorted(leaks.items())]

    @staticmethod
    def _holds_enough(words: set[int], run: np.ndarray) -> bool:
        return len(words.intersection(run.tolist())) >= LEAST_COMMON * len(words)

    def _alike(self, terms: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(item, start, end)`` around the passages of a text that the latent space finds close to one of an item."""
        if not len(terms):
            return
        ix, width = self.index, min(WINDOW, len(terms))
        starts = np.array(_starts(len(terms), WINDOW // 2))
        outside = np.r_[0, np.cumsum(terms < 0)]
        outside = outside[starts + width] - outside[starts]
        # What the terms can add at most, and the length that unknown words give at least, rule most passages out.
        most = np.r_[0, np.cumsum(self.pull[terms])]
        able = most[starts + width] - most[starts] + 1e-6 >= PROPOSED * ix.unknown * np.sqrt(outside)
        able &= outside < width
        starts, outside = starts[able], outside[able]
        for part in range(0, len(starts), BLOCK):
            at = starts[part:part + BLOCK]
            vectors = ix.space[terms[at[:, None] + np.arange(width)]].sum(axis=1)
            length = np.sqrt((vectors ** 2).sum(axis=1) + outside[part:part + BLOCK] * ix.unknown ** 2 + 1e-9)
            near, passage = np.nonzero(vectors @ ix.passages.T >= PROPOSED * length[:, None])
            for i, start in sorted(set(zip(ix.owner[passage].tolist(), at[near].tolist()))):
                yield i, max(0, start - int(self.room[i])), start + int(self.room[i])

    def _places(self, terms: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(item, start, end)`` of the places that hold every run with enough telling words of an item."""
        at = np.flatnonzero(terms >= 0)
        start = self.first[terms[at]]
        count = self.first[terms[at] + 1] - start
        item = self.told[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]
        order = np.argsort(item, kind="stable")
        item, at = item[order], np.repeat(at, count)[order]
        last = np.arange(len(item)) + self.needed[item] - 1
        inside = np.flatnonzero(last < len(item))
        last = last[inside]
        close = (item[last] == item[inside]) & (at[last] - at[inside] < self.room[item[inside]])
        item, low, high = item[inside[close]], at[last[close]], at[inside[close]]
        low, high = np.maximum(low - self.room[item] + 1, 0), high + self.room[item]
        place: tuple[int, int, int] | None = None
        for i, a, b in zip(item.tolist(), low.tolist(), high.tolist()):
            if place and place[0] == i and a <= place[2]:
                place = (i, place[1], max(b, place[2]))
            else:
                if place:
                    yield place
                place = (i, a, b)
        if place:
            yield place

    def _best_run(self, i: int, low: int, place: list[int]) -> tuple[float, float, int] | None:
        """Common share, answer share and start of the run of ``place`` that holds most of the item, if enough."""
        item, width = self.index.items[i], int(self.room[i])
        own = set(item.terms)
        held = [(at, t) for at, t in enumerate(place) if t in own]
        best, end = None, 0
        telling: dict[int, int] = {}
        for begin, (at, term) in enumerate(held):
            while end < len(held) and held[end][0] < at + width:
                if held[end][1] in item.answer:
                    telling[held[end][1]] = telling.get(held[end][1], 0) + 1
                end += 1
            if len(telling) >= self.needed[i] and end - begin >= LEAST_COMMON * len(item.terms):
                common = common_subsequence(item.terms, [t for _, t in held[begin:end]]) / len(item.terms)
                if common >= LEAST_COMMON and (best is None or common > best[0]):
                    best = (common, len(telling) / len(item.answer), low + at)
                    if common == 1:
                        break
            if term in telling:
                telling[term] -= 1
                if not telling[term]:
                    del telling[term]
        return best

    def _closest_run(self, i: int, place: np.ndarray) -> tuple[float, int]:
        """The highest cosine between the item and a run of the place as long as it, and where that run starts."""
        n = min(len(self.index.items[i].terms), len(place))
        sums = np.zeros((len(place) + 1, self.index.space.shape[1]))
        np.cumsum(self.index.space[place], axis=0, out=sums[1:])
        outside = np.r_[0, np.cumsum(place < 0)]
        vectors = sums[n:] - sums[:-n]
        length = np.sqrt((vectors ** 2).sum(axis=1) + (outside[n:] - outside[:-n]) * self.index.unknown ** 2 + 1e-9)
        cosines = vectors @ self.whole[i] / length
        return float(cosines.max()), int(cosines.argmax())


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item in it, with the evidence.

    NULL and empty texts contain nothing, and items without a word are
    contained nowhere.  Repeated documents and items are reported each.
    Other columns are left out.
    """
    kind = dict(docs.dtypes)[key]
    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"))
    schema = f"{key} {kind}, item_id bigint, cosine double, common_share double, answer_share double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in build_indexes(rows, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches, shared=shared):
            searcher = Searcher(shared.value)
            for batch in batches:
                hits = [(k, *leak) for k, raw in zip(batch["_key"], batch["_text"]) for leak in searcher.leaks(raw)]
                names = [key, "item_id", "cosine", "common_share", "answer_share"]
                yield {n: [h[i] for h in hits] for i, n in enumerate(names)}

        found = found.union(map_batches(rows, run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, that contain no benchmark item."""
    rows = docs.select(F.col(text).cast("binary").alias("_text"))
    for index in build_indexes(rows, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(shared.value)
            for b in batches:
                texts = b.column(b.schema.get_field_index("_text")).to_pylist()
                clean = b.filter(pa.array([not searcher.leaks(raw) for raw in texts], pa.bool_()))
                yield clean.select([n for n in b.schema.names if n != "_text"])

        docs = docs.withColumn("_text", F.col(text).cast("binary")).mapInArrow(keep, docs.schema)
    return docs
