"""Count greedy longest-match word pieces in time linear in the text, without building the pieces.

The vocabulary is a trie.  Where a word leaves the trie, greedy matching
would cut off the longest piece and go on with what is left; the state after
that, and the number of pieces cut off on the way, depend only on the trie
node.  Both are worked out once per node (a failure link and a popped-piece
count), so counting follows one link or one failure per character and never
looks back.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame

from starloom.llm.common import map_batches

#: Words whose counts a task remembers; when it is full, remembering starts anew.
REMEMBERED = 500_000


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file, whose lines hold a piece in base 64 and its id."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """The automaton of a vocabulary that holds every single byte."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        pieces = set(vocabulary) - {b""}
        missing = [i for i in range(256) if bytes([i]) not in pieces]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes, so some words have no pieces")
        self.next: list[dict[int, int]] = [{}]
        piece = [False]
        for p in pieces:
            node = 0
            for c in p:
                to = self.next[node].get(c)
                if to is None:
                    to = self.next[node][c] = len(self.next)
                    self.next.append({})
                    piece.append(False)
                node = to
            piece[node] = True
        self.fail = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        todo = deque([0])
        while todo:
            node = todo.popleft()
            for c, child in self.next[node].items():
                if piece[child]:
                    self.fail[child], self.popped[child] = 0, 1
                else:
                    at, count = self.fail[node], self.popped[node]
                    while c not in self.next[at]:
                        count += self.popped[at]
                        at = self.fail[at]
                    self.fail[child], self.popped[child] = self.next[at][c], count
                todo.append(child)

    def count(self, word: bytes) -> int:
        """Pieces of one word."""
        node = total = 0
        follow, fail, popped = self.next, self.fail, self.popped
        for c in word:
            while c not in follow[node]:
                total += popped[node]
                node = fail[node]
            node = follow[node][c]
        while node:
            total += popped[node]
            node = fail[node]
        return total


def count_pieces(docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Words, bytes and word pieces of every whole text, one row per row of ``docs``.

    A word is a run of bytes without ASCII white space.  It is matched with a
    space before it, as vocabularies of running text store it.  ``vocabulary``
    is a rank file; by default ``byte_bpe_multi_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names.  A NULL or empty text has no words.  Other
    columns are left out.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches):
        counter = PieceCounter(shared.value)
        known: dict[bytes, int] = {}

        def pieces(word: bytes) -> int:
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[word] = counter.count(b" " + word)
            return n

        for batch in batches:
            texts = [raw or b"" for raw in batch["_text"]]
            words = [t.split() for t in texts]
            yield {key: batch["_key"], "n_bytes": [len(t) for t in texts], "n_words": [len(w) for w in words],
                   "n_tokens": [sum(map(pieces, w)) for w in words]}

    return map_batches(docs.selectExpr(f"`{key}` AS _key", f"`{text}` AS _text"), run,
                       f"{key} {dict(docs.dtypes)[key]}, n_bytes bigint, n_words bigint, n_tokens bigint")
