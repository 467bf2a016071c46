"""Score texts with a log-bilinear model trained by noise-contrastive estimation.

Frequent words are classes of their own; every other word belongs to a class
by its last bytes.  The model predicts a class from the two words before it:
a context word's vector, weighted by its place, is matched with the class's
vector, and a bias is added.  Because the two context words add up in the
exponent, the normaliser of every possible context is one entry of a single
matrix product, so probabilities are exactly normalised at the cost of a
lookup.  Inside its class, a word has its smoothed share of the training
tokens, which makes the score a log probability over the whole vocabulary.

Training reads every training text once: each partition trains on its own
texts from a common start, and the parameters are averaged by tokens.
Word counts, vocabulary and class sizes cover all training texts.  Counts of
rare words are never held in one place: those words are joined by key.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import map_batches, tree_sum
from starloom.session import materialize

HEAD = 768        # frequent words that are classes of their own
ENDINGS = 256     # classes of all other words
CLASSES = HEAD + ENDINGS
DIM = 16
NOISE = 32
BATCH = 4096
STEP = 0.15
#: Most frequent words whose counts every task holds.
COUNTED = 65_536
REMEMBERED = 400_000
END = b""


def is_held_out(key: Column) -> Column:
    """The seventh of all documents that the model does not learn from; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def tokens_of(raw: bytes | None) -> list[bytes]:
    """Lower-case words (A to Z only) and the end mark, which is the empty word."""
    words = (raw or b"").lower().split()
    words.append(END)
    return words


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs: rows ``(word, n)``."""

    def run(batches):
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for raw in batch["_text"]:
                counts.update(tokens_of(raw))
                if len(counts) > REMEMBERED:
                    yield {"word": list(counts), "n": list(counts.values())}
                    counts.clear()
        yield {"word": list(counts), "n": list(counts.values())}

    return map_batches(docs.select("_text"), run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: bytes) -> int:
    return HEAD + zlib.crc32(word[-3:]) % ENDINGS


class _Codes(dict):
    """Word to code: its rank for a counted word, else minus one minus its class."""

    def __missing__(self, word: bytes) -> int:
        code = -1 - _ending(word)
        if len(self) < REMEMBERED:
            self[word] = code
        return code


@dataclass
class Vocabulary:
    """The counted words by rank, and the totals of the training tokens."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_words: np.ndarray

    def codes(self) -> _Codes:
        return _Codes((w, i) for i, w in enumerate(self.words))

    def classes(self) -> np.ndarray:
        """The class of each counted word."""
        return np.array([i if i < HEAD else _ending(w) for i, w in enumerate(self.words)], np.int64)


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals of all counts, and the :data:`COUNTED` most frequent words with the end mark first."""
    top = (counts.orderBy(F.col("word") != F.lit(END), F.desc("n"), "word").limit(COUNTED)
           .select("word", "n").toPandas())
    words = [bytes(w) for w in top["word"]]
    ending = (F.lit(HEAD) + F.crc32(F.substring("word", -3, 3)) % ENDINGS).cast("int")
    by_class = counts.groupBy(ending.alias("c")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in by_class:
        class_tokens[r["c"]], class_words[r["c"]] = r["n"], r["words"]
    tokens, distinct = int(class_tokens.sum()), int(class_words.sum())
    n = top["n"].to_numpy(np.float64)
    for i, w in enumerate(words[:HEAD]):  # head words are not part of their ending's class
        class_tokens[_ending(w)] -= n[i]
        class_words[_ending(w)] -= 1
        class_tokens[i] = n[i]
    return Vocabulary(words, n, tokens, distinct, class_tokens, class_words)


class LogBilinear:
    """Parameters in one flat array: context vectors, class vectors, place weights and biases."""

    def __init__(self, flat: np.ndarray) -> None:
        a, b = CLASSES * DIM, 2 * CLASSES * DIM
        self.flat = flat
        self.context = flat[:a].reshape(CLASSES, DIM)
        self.output = flat[a:b].reshape(CLASSES, DIM)
        self.place = flat[b:b + 2 * DIM].reshape(2, DIM)
        self.bias = flat[b + 2 * DIM:]

    @classmethod
    def start(cls, share: np.ndarray) -> LogBilinear:
        """Small random vectors, and the classes' log shares as biases."""
        rng = np.random.default_rng(7)
        flat = (rng.standard_normal(2 * CLASSES * DIM + 2 * DIM + CLASSES) * 0.1).astype(np.float32)
        model = cls(flat)
        model.place[:] = 1.0
        model.bias[:] = np.log(share)
        return model

    def train(self, before2: np.ndarray, before1: np.ndarray, word: np.ndarray, share: np.ndarray,
              squares: np.ndarray, rng: np.random.Generator) -> None:
        """One pass over the given tokens in random order, in place; ``squares`` keeps the step sizes."""
        order = rng.permutation(len(word))
        log_noise = np.log(share * NOISE).astype(np.float32)
        cumulative = np.cumsum(share)
        past = LogBilinear(squares)
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            h2, h1, w = before2[rows], before1[rows], word[rows]
            noise = np.searchsorted(cumulative, rng.random(NOISE) * cumulative[-1]).clip(0, CLASSES - 1)
            r1, r2, q, qn = self.context[h1], self.context[h2], self.output[w], self.output[noise]
            guess = r1 * self.place[0] + r2 * self.place[1]
            hit = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, q) + self.bias[w] - log_noise[w]))
            miss = 1 / (1 + np.exp(log_noise[noise] - self.bias[noise] - guess @ qn.T))
            toward = hit[:, None] * q - miss @ qn
            scale = np.float32(1 / len(rows))
            self._step("output", np.concatenate([w, noise]),
                       np.concatenate([hit[:, None] * guess, -(miss.T @ guess)]) * scale, past)
            self._step("bias", np.concatenate([w, noise]), np.concatenate([hit, -miss.sum(0)]) * scale, past)
            self._step("context", np.concatenate([h1, h2]),
                       np.concatenate([toward * self.place[0], toward * self.place[1]]) * scale, past)
            self._step("place", np.arange(2), np.stack([(toward * r1).sum(0), (toward * r2).sum(0)]) * scale, past)

    def _step(self, part: str, rows: np.ndarray, gradient: np.ndarray, past: LogBilinear) -> None:
        order = np.argsort(rows.astype(np.int16), kind="stable")
        sorted_rows = rows[order]
        first = np.flatnonzero(np.r_[True, sorted_rows[1:] != sorted_rows[:-1]])
        g, at = np.add.reduceat(gradient[order], first), sorted_rows[first]
        squares = getattr(past, part)
        squares[at] += g * g
        getattr(self, part)[at] += np.float32(STEP) * g / np.sqrt(squares[at] + np.float32(1e-8))

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each class after each word one and two places back, and the log normaliser of both."""
        one = (self.context * self.place[0]) @ self.output.T + self.bias
        two = (self.context * self.place[1]) @ self.output.T
        return one, two, np.log(np.exp(one) @ np.exp(two).T)


def _sequences(codes: _Codes, classes: np.ndarray, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Class of every token of the texts in turn, each text opened by two end marks, and which are tokens."""
    flat: list[bytes] = []
    starts = []
    for raw in texts:
        starts.append(len(flat))
        flat += (END, END)
        flat += tokens_of(raw)
    found = np.fromiter(map(codes.__getitem__, flat), np.int64, len(flat))
    real = np.ones(len(flat), bool)
    real[starts] = real[np.array(starts, np.int64) + 1] = False
    return np.where(found >= 0, classes[np.maximum(found, 0)], -1 - found), real


def train_model(docs: DataFrame, vocabulary: Vocabulary, chunk: int = 256) -> LogBilinear:
    """Average the parameters that each partition of ``docs`` reaches from the common start."""
    share = (vocabulary.class_tokens + 1) / (vocabulary.class_tokens + 1).sum()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, LogBilinear.start(share).flat))

    def run(batches):
        vocab, start = shared.value
        codes, classes = vocab.codes(), vocab.classes()
        model, squares = LogBilinear(start.copy()), np.full(start.shape, 1e-4, np.float32)
        rng, seen = np.random.default_rng(11), 0
        for batch in batches:
            for at in range(0, len(batch["_text"]), chunk):
                ids, real = _sequences(codes, classes, batch["_text"][at:at + chunk])
                here = np.flatnonzero(real)
                model.train(ids[here - 2], ids[here - 1], ids[here], share, squares, rng)
                seen += len(here)
        if seen:
            yield {"part": [(np.append(model.flat.astype(np.float64), 1.0) * seen).tobytes()]}

    def add(total: bytes | None, part: bytes) -> bytes:
        return part if total is None else (np.frombuffer(total) + np.frombuffer(part)).tobytes()

    total = tree_sum(map_batches(docs.select("_text"), run, "part binary"), add)
    if total is None:
        return LogBilinear(shared.value[1])
    summed = np.frombuffer(total)
    return LogBilinear((summed[:-1] / summed[-1]).astype(np.float32))


def _score_tokens(docs: DataFrame, vocabulary: Vocabulary, model: LogBilinear) -> DataFrame:
    """A row per document with what a task can add up, and a row per document and rare word."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model.flat))
    kind = dict(docs.dtypes)["_key"]

    def run(batches):
        vocab, flat = shared.value
        codes, classes = vocab.codes(), vocab.classes()
        one, two, norm = LogBilinear(flat).tables()
        log_count = np.log10(vocab.counts + 1)
        in_class = np.log10(vocab.class_tokens + vocab.class_words + 1)
        in_class[:HEAD] = 0
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("row", "_key", "held_out", "word", "n", "known", "base", "model")}
            for key, held, raw in zip(batch["_key"], batch["held_out"], batch["_text"]):
                words = tokens_of(raw)
                found = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
                counted = found >= 0
                rank = found[counted]
                ids = -1 - found
                ids[counted] = classes[rank]
                before = np.concatenate([[0, 0], ids])  # the end mark is class 0
                h2, h1 = before[:-2], before[1:-1]
                score = (one[h1, ids] + two[h2, ids] - norm[h1, h2]).sum(dtype=np.float64) / np.log(10)
                score += log_count[rank[rank >= HEAD]].sum() - in_class[ids].sum()
                rare = Counter(w for w, c in zip(words, counted.tolist()) if not c)
                row += 1
                out["row"] += [row] * (1 + len(rare))
                out["word"] += [None, *rare]
                out["n"] += [len(words), *rare.values()]
                for name, value in (("_key", key), ("held_out", held), ("known", int(counted.sum())),
                                    ("base", float(log_count[rank].sum())), ("model", float(score))):
                    out[name] += [value, *[None] * len(rare)]
            yield out

    return map_batches(docs, run, f"row bigint, _key {kind}, held_out boolean, word binary, n bigint, known bigint, "
                                  "base double, model double")


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, one row per row of ``docs``.

    The model learns from the documents that :func:`is_held_out` leaves.
    ``base_score`` is that of the smoothed word frequencies alone, ``score``
    that of the model.  A NULL or empty text consists of its end mark.
    Repeated rows are scored alike.  Other columns are left out.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), is_held_out(F.col(key)).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = materialize(count_words(training), "word-counts")
    vocabulary = read_vocabulary(counts)
    parts = materialize(_score_tokens(rows, vocabulary, train_model(training, vocabulary)), "token-scores")
    whole = parts.where("word IS NULL").drop("word")
    known = counts.select("word", F.col("n").alias("count"))
    rare = (parts.where("word IS NOT NULL").select("row", "word", "n").join(known, "word").groupBy("row")
            .agg(F.sum("n").alias("rare_known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare_log")))
    zero = F.lit(0)
    log = F.coalesce("rare_log", F.lit(0.0))
    per_token = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return whole.join(rare, "row", "left").select(
        F.col("_key").alias(key), "held_out", F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", zero)).cast("bigint").alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + log - F.col("n") * per_token).alias("base_score"), (F.col("model") + log).alias("score"))
