"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Email addresses, IP addresses, payment cards and international phone numbers
are decided by their patterns and validators alone.  Account numbers (IBAN),
national identity numbers and local phone numbers are proposed more loosely
and kept if their score reaches a threshold: a passed checksum and a telling
word close by raise it, a word that names another kind of number lowers it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from starloom.llm.spans import Span, scan_spans

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("iban", "national_id", "local_phone")

# The possessive forms match what the plain forms match, in time linear in the text: a run that
# fails is passed over at once, since none of its suffixes could succeed where it did not.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9-])")

#: Words that speak for a kind, and words that speak for some other number.
_FOR = {
    "iban": re.compile(r"(?i)\b(iban|account|bank|konto|cuenta|compte)\b"),
    "national_id": re.compile(r"(?i)\b(ssn|social security|national id|tax id)\b"),
    "local_phone": re.compile(r"(?i)\b(phone|tel|telephone|call|mobile|fax|telefon|tel[eé]fono)\b"),
}
_AGAINST = re.compile(r"(?i)\b(isbn|order|invoice|version|part|serial|article)\b")
#: Score of a proposed span before its context is read; checksums have been passed by then.
_START = {"iban": 0.8, "national_id": 0.4, "local_phone": 0.4}
CONTEXT = 40
#: No country's account numbers are shorter.
SHORTEST_ACCOUNT = 15
THRESHOLD = 0.6


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = ord(d) - 48
        if i % 2:
            n = n * 2 - 9 * (n > 4)
        total += n
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number passes the mod-97 checksum."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account_numbers(text: str) -> list[tuple[int, int]]:
    """Spans of account numbers that pass their checksum.

    Capitals or digits that follow the number look like more of it, so shorter
    ends at a space are tried until the checksum passes.
    """
    found = []
    m = _IBAN.search(text)
    while m:
        end = m.end()
        while end - m.start() >= SHORTEST_ACCOUNT and not mod_97(text[m.start():end]):
            end = text.rfind(" ", m.start(), end)
        if end - m.start() >= SHORTEST_ACCOUNT:
            found.append((m.start(), end))
        else:
            end = m.start() + 1
        m = _IBAN.search(text, end)
    return found


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def base_spans(text: str) -> list[Span]:
    """Spans that pattern and validator decide, leftmost and non-overlapping per kind."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if "." in text:
        found += [("ip", *m.span()) for m in _IP.finditer(text) if m[2] and all(map(_small, m.groups()))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def scored_spans(text: str) -> list[tuple[Span, float]]:
    """Proposed spans of the looser kinds with their scores after the context was read."""
    out = []
    for kind, pattern in (("iban", _IBAN), ("national_id", _NATIONAL_ID), ("local_phone", _LOCAL_PHONE)):
        for start, end in account_numbers(text) if kind == "iban" else (m.span() for m in pattern.finditer(text)):
            near = text[max(0, start - CONTEXT):start] + " | " + text[end:end + CONTEXT]
            score = _START[kind] + 0.3 * bool(_FOR[kind].search(near)) - 0.3 * bool(_AGAINST.search(near))
            out.append(((kind, start, end), round(score, 2)))
    return out


def _make_finder():
    def find(text: str) -> tuple[list[Span], list[Span]]:
        base = base_spans(text)
        if not any(map(text.__contains__, "0123456789")):
            return base, []
        more = [s for s, score in scored_spans(text) if score >= THRESHOLD]
        return base, [s for s in more if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
    return find


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text, one row per row of ``docs``.

    Counts and ``base_sha256`` cover the four kinds of :data:`BASE_KINDS`,
    ``spans`` all kinds.  A NULL or empty text has no spans.  Rows with equal
    keys stay apart, and other columns are left out.
    """
    return scan_spans(docs, BASE_KINDS, MORE_KINDS, _make_finder, key, dict(docs.dtypes)[key], text)
