"""Spans of matched text: one summary row per document, with a digest of the plain rules' spans."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from starloom.llm.common import map_batches, text_of

Span = tuple[str, int, int]


def joined(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` by start, then by the order of ``kinds``, with commas between."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], kinds.index(x[0]), x[2])))


def scan_spans(docs: DataFrame, base_kinds: Sequence[str], more_kinds: Sequence[str],
               make_finder: Callable[[], Callable[[str], tuple[list[Span], list[Span]]]],
               key: str = "doc_id", key_type: str = "bigint", text: str = "text") -> DataFrame:
    """One row per document: base spans counted by kind and digested, and all spans.

    ``make_finder`` is called once per task and returns a function from a
    whole text to (base spans, further spans).  Offsets count code points and
    ends are exclusive.
    """
    kinds = [*base_kinds, *more_kinds]
    counts = [f"n_{k}" for k in base_kinds]

    def run(batches):
        find = make_finder()
        for batch in batches:
            out: dict[str, list] = {key: batch["_key"], "base_sha256": [], "spans": [], **{c: [] for c in counts}}
            for raw in batch["_text"]:
                base, more = find(text_of(raw))
                found = joined(base, kinds)
                out["base_sha256"].append(hashlib.sha256(found.encode()).hexdigest())
                out["spans"].append(joined([*base, *more], kinds) if more else found)
                for k, c in zip(base_kinds, counts):
                    out[c].append(sum(s[0] == k for s in base))
            yield out

    schema = f"{key} {key_type}, {', '.join(f'{c} bigint' for c in counts)}, base_sha256 string, spans string"
    return map_batches(docs.selectExpr(f"`{key}` AS _key", f"`{text}` AS _text"), run, schema)
