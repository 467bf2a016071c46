"""Probabilistic automata inferred from example strings by merging states of their prefix tree.

The prefix tree of the examples records how often each state is reached,
ended in and left by each symbol.  States are visited from the root; one
whose statistics are compatible with an accepted state's (the difference of
every frequency stays inside the Hoeffding bound, for all common
continuations) is merged into it.  What remains is a small automaton that
gives every string a probability.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable


class Automaton:
    """States with end counts and counted transitions; ``log2_per_symbol`` scores a string."""

    def __init__(self) -> None:
        self.ends: list[int] = [0]
        self.visits: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]

    def add(self, text: str) -> None:
        state = 0
        self.visits[0] += 1
        for c in text:
            to = self.next[state].get(c)
            if to is None:
                to = len(self.ends)
                self.next[state][c] = to
                self.taken[state][c] = 0
                self.ends.append(0)
                self.visits.append(0)
                self.next.append({})
                self.taken.append({})
            self.taken[state][c] += 1
            self.visits[to] += 1
            state = to
        self.ends[state] += 1

    def _compatible(self, a: int, b: int, alpha: float) -> bool:
        scale = math.sqrt(0.5 * math.log(2 / alpha))
        todo = [(a, b)]
        while todo:
            p, q = todo.pop()
            n, m = self.visits[p], self.visits[q]
            if not n or not m:
                continue
            bound = scale * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[p] / n - self.ends[q] / m) > bound:
                return False
            for c in self.taken[p].keys() | self.taken[q].keys():
                if abs(self.taken[p].get(c, 0) / n - self.taken[q].get(c, 0) / m) > bound:
                    return False
            todo += [(self.next[p][c], self.next[q][c]) for c in self.next[q] if c in self.next[p]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the states that its strings reach from ``into``."""
        todo = [(into, tree)]
        while todo:
            p, q = todo.pop()
            self.ends[p] += self.ends[q]
            self.visits[p] += self.visits[q]
            for c, child in self.next[q].items():
                self.taken[p][c] = self.taken[p].get(c, 0) + self.taken[q][c]
                if c in self.next[p]:
                    todo.append((self.next[p][c], child))
                else:
                    self.next[p][c] = child

    def log2_per_symbol(self, text: str, symbols: int) -> float:
        """Mean log2 probability over the symbols of ``text`` and its end; unseen steps get a small share."""
        state: int | None = 0
        total = 0.0
        for c in text:
            seen = self.taken[state].get(c, 0) if state is not None else 0
            visits = self.visits[state] if state is not None else 0
            total += math.log2((seen + 0.5) / (visits + 0.5 * (symbols + 1)))
            state = self.next[state].get(c) if state is not None else None
        ends, visits = (self.ends[state], self.visits[state]) if state is not None else (0, 0)
        return (total + math.log2((ends + 0.5) / (visits + 0.5 * (symbols + 1)))) / (len(text) + 1)


def infer(examples: Iterable[str], alpha: float = 0.01) -> Automaton:
    """The automaton of the examples; ``alpha`` is the chance of keeping apart states that are alike."""
    a = Automaton()
    for text in examples:
        a.add(text)
    kept = [0]
    edge = deque((0, c) for c in sorted(a.next[0]))
    while edge:
        parent, c = edge.popleft()
        state = a.next[parent][c]
        if state in kept:
            continue
        for known in kept:
            if a._compatible(known, state, alpha):
                a.next[parent][c] = known
                before = set(a.next[known])
                a._fold(known, state)
                edge.extend((known, x) for x in sorted(set(a.next[known]) - before))
                break
        else:
            kept.append(state)
            edge.extend((state, x) for x in sorted(a.next[state]))
    return a
