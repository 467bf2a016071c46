"""Find secrets in texts: plain patterns, and words whose format looks like known credentials.

Values that the patterns find serve as labelled credentials; long words
outside them are labelled ordinary.  A bounded sample of each (the
``sample`` smallest by hash over all texts, so it does not depend on how
the table is partitioned) trains one probabilistic automaton per class.
Every candidate word of every text is then scored by how much likelier its
format is as a credential, against a cutoff halfway between a high quantile of
the held-out ordinary words and the median held-out credential.  Credentials
that the patterns miss are among the words labelled ordinary, so words that
score like credentials are left out of the examples and the automata fitted anew.
"""

from __future__ import annotations

import heapq
import re
import zlib
from dataclasses import dataclass
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.automata import Automaton, infer
from starloom.llm.common import map_batches, text_of
from starloom.llm.spans import Span, scan_spans

BASE_KINDS = ("assign", "access", "hex")
MORE_KINDS = ("format",)

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}+")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
LEAST_EXAMPLES = 20
#: The cutoff looks at this quantile of the ordinary scores, so a few credentials among them do not lift it.
ORDINARY_QUANTILE = 0.98
#: Fits at most; each leaves out the words that score at least half as high as the median credential.
FITS = 10

#: Symbols of the automata: digits, letters that hexadecimal numbers use, other letters, signs.
_CLASSES = str.maketrans({c: s for chars, s in (
    ("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"), ("ABCDEF", "A"),
    ("GHIJKLMNOPQRSTUVWXYZ", "G"), ("+/_.=-", "_")) for c in chars})
SYMBOLS = 6


def _matches(text: str) -> list[tuple[Span, str]]:
    """Base spans with the credential inside each."""
    found: list[tuple[Span, str]] = []
    lower = text.lower()
    if any(map(lower.__contains__, _KEYWORDS)) or not text.isascii():
        found += [(("assign", *m.span()), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(("access", *m.span()), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(("hex", *m.span()), m[0]) for m in _HEX.finditer(text)]
    return found


def base_spans(text: str) -> list[Span]:
    """Spans that the patterns decide, leftmost and non-overlapping per kind."""
    return [span for span, _ in _matches(text)]


def _outside(span: tuple[int, int], taken: list[Span]) -> bool:
    return all(span[1] <= s or e <= span[0] for _, s, e in taken)


@dataclass
class FormatModel:
    """Automata of credentials and of ordinary words, and the score from which a word counts as a credential."""

    secret: Automaton
    ordinary: Automaton
    cutoff: float

    def score(self, word: str) -> float:
        shape = word.translate(_CLASSES)
        return self.secret.log2_per_symbol(shape, SYMBOLS) - self.ordinary.log2_per_symbol(shape, SYMBOLS)


def sample_words(docs: DataFrame, text: str = "text", sample: int = 600) -> dict[str, list[str]]:
    """Up to ``sample`` distinct credentials and as many ordinary long words, those with the smallest hashes."""

    def run(batches):
        best: dict[str, dict[str, int]] = {"secret": {}, "ordinary": {}}

        def keep(kind: str, word: str) -> None:
            known = best[kind]
            known[word] = zlib.crc32(word.encode())
            if len(known) >= 4 * sample:
                best[kind] = dict(heapq.nsmallest(sample, known.items(), key=lambda x: (x[1], x[0])))

        for batch in batches:
            for raw in batch["_text"]:
                body = text_of(raw)
                found = _matches(body)
                for _, word in found:
                    keep("secret", word)
                taken = [span for span, _ in found]
                for m in _LONG.finditer(body):
                    if _outside(m.span(), taken):
                        keep("ordinary", m[0])
        for kind, known in best.items():
            rows = heapq.nsmallest(sample, known.items(), key=lambda x: (x[1], x[0]))
            yield {"kind": [kind] * len(rows), "word": [w for w, _ in rows], "hash": [h for _, h in rows]}

    words = map_batches(docs.selectExpr(f"`{text}` AS _text"), run, "kind string, word string, hash bigint")
    words = words.distinct()
    return {kind: [r["word"] for r in words.where(F.col("kind") == kind).orderBy("hash", "word").limit(sample)
                   .collect()] for kind in ("secret", "ordinary")}


def fit_formats(examples: dict[str, list[str]]) -> FormatModel | None:
    """Train on every other example and set the cutoff on the rest; None if there are too few credentials."""
    secret, ordinary = examples["secret"], examples["ordinary"]
    if len(secret) < LEAST_EXAMPLES:
        return None
    for _ in range(FITS):
        model = FormatModel(*(infer(w.translate(_CLASSES) for w in words[::2]) for words in (secret, ordinary)), 0.0)
        typical = median(map(model.score, secret[1::2]))
        rest = [w for w in ordinary if typical <= 0 or model.score(w) < typical / 2]
        if len(rest) in (0, len(ordinary)):
            break
        ordinary = rest
    scores = sorted(map(model.score, ordinary[1::2])) or [0.0]
    model.cutoff = max(0.25, (scores[int(ORDINARY_QUANTILE * (len(scores) - 1))] + typical) / 2)
    return model


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 600) -> DataFrame:
    """Secrets in every whole text, one row per row of ``docs``.

    Counts and ``base_sha256`` cover the patterns of :data:`BASE_KINDS`;
    ``spans`` adds words of credential format.  A NULL or empty text has no
    spans.  With fewer than 20 credentials to learn from, only the patterns
    speak.  Other columns are left out.
    """
    model = fit_formats(sample_words(docs, text, sample))

    def make_finder():
        def find(body: str) -> tuple[list[Span], list[Span]]:
            base = base_spans(body)
            if model is None:
                return base, []
            return base, [("format", *m.span()) for m in _LONG.finditer(body)
                          if _outside(m.span(), base) and model.score(m[0]) >= model.cutoff]
        return find

    return scan_spans(docs, BASE_KINDS, MORE_KINDS, make_finder, key, dict(docs.dtypes)[key], text)
