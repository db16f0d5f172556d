"""Personal data in texts: patterns propose, checksums confirm, and words nearby count for or against.

Every finding has a score from 0 to 1.  It starts with what the pattern is
worth by itself, is 1 where a checksum holds, and rises or falls with words
shortly before the finding.  Findings of the basic kinds (mail and IP
addresses, card and phone numbers in international form) stand whatever
their score.  Others need a checksum or a word that names them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfwise.llm.arrow import add_columns

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
BASIC = KINDS[:4]
LEAST_SCORE = 0.6
#: How far before a finding a word counts.
NEARBY_CHARS = 40

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs of digits are taken whole, so a long one is read once and not from each of its digits.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?0?[0-9]{2,5}\)?[ /.-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])")
NOT_DIGITS = re.compile(r"[^0-9]+")

#: Words that speak for a kind, in English, German, French and Spanish, and words that speak against any.
NAMED = {
    "email": r"e-?mail|mail|correo|courriel",
    "ip": r"ip|address|adresse|host|server",
    "card": r"card|visa|mastercard|credit|karte|kreditkarte|carte|tarjeta",
    "phone": r"phone|telephone|tel|call|mobile|fax|telefon|handy|téléphone|teléfono|móvil",
    "iban": r"iban|account|konto|compte|cuenta",
    "ssn": r"ssn|social security",
}
AGAINST = r"version|isbn|order|invoice|sku|serial|example"
NEAR = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in (NAMED | {"other": AGAINST}).items()}
#: What a pattern is worth without a checksum or a word nearby.
WORTH = {"email": 0.8, "ip": 0.6, "card": 0.3, "phone": 0.7, "iban": 0.3, "ssn": 0.4, "local phone": 0.3}


class Finding(NamedTuple):
    start: int
    kind: str
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an international account number hold."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses: from each ``@`` with a domain back over what can stand before it."""
    end = 0
    for domain in AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end


def proposals(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Kind, place and worth of every pattern that its own checks don't rule out."""
    for start, end in emails(text):
        yield "email", start, end, WORTH["email"]
    digits = lambda m: NOT_DIGITS.sub("", m[0])
    for m in IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span(), WORTH["ip"]
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(d := digits(m)) <= 19 and luhn(d):
            yield "card", *m.span(), 1.0
    for m in PHONE.finditer(text):
        if 10 <= len(digits(m)) <= 15:
            yield "phone", *m.span(), WORTH["phone"]
    for m in IBAN.finditer(text):
        parts = m[0].split(" ")  # words in capitals can follow the number
        while len(account := "".join(parts)) > 14 and not mod97(account):
            parts.pop()
        if len(account) > 14:
            yield "iban", m.start(), m.start() + len(" ".join(parts)), 1.0
    for m in SSN.finditer(text):
        yield "ssn", *m.span(), WORTH["ssn"]
    for m in LOCAL_PHONE.finditer(text):
        if 9 <= len(digits(m)) <= 13:
            yield "phone", *m.span(), WORTH["local phone"]


def scored(text: str, kind: str, start: int, end: int, worth: float) -> Finding:
    """A finding with its score after the words before it: up to 0.4 more for its name, 0.2 less for other things'."""
    before = text[max(0, start - NEARBY_CHARS):start]
    score = worth + 0.4 * bool(NEAR[kind].search(before)) - 0.2 * (worth < 1 and bool(NEAR["other"].search(before)))
    return Finding(start, kind, end, round(min(1.0, max(0.0, score)), 2))


def find(text: str | None) -> list[tuple[Finding, bool]]:
    """All findings in order, and whether each is of a basic kind; the others never overlap any.

    A null text has none.
    """
    basic, more = [], []
    for kind, start, end, worth in proposals(text or ""):
        sure = kind in BASIC and worth != WORTH["local phone"]
        (basic if sure else more).append(scored(text, kind, start, end, worth))
    place = lambda f: (f.start, KINDS.index(f.kind))
    added, taken, at, end = [], sorted((f.start, f.end) for f in basic), 0, 0
    for f in sorted((f for f in more if f.score >= LEAST_SCORE), key=place):
        while at < len(taken) and taken[at][0] < f.end:
            end = max(end, taken[at][1])
            at += 1
        if f.start >= end:
            added.append(f)
            end = f.end
    return sorted([(f, True) for f in basic] + [(f, False) for f in added], key=lambda f: place(f[0]))


def masked(text: str | None) -> str | None:
    """``text`` with the kind in place of each finding; overlapping findings are replaced as one."""
    if text is None:
        return None
    parts, end = [], 0
    for f, _ in find(text):
        if f.start >= end:
            parts += [text[end:f.start], f"[{f.kind.upper()}]"]
        end = max(end, f.end)
    return "".join(parts) + text[end:]


def detect(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``findings``: kind, start, end, score and whether it is of a basic kind.

    Places count characters from 0, the end is exclusive.  Null and empty
    texts have an empty list.  Rows are judged one by one, so repeated rows
    and ids need no care; a column named ``findings`` is replaced.
    """
    compute = lambda texts: ([[(f.kind, f.start, f.end, f.score, basic) for f, basic in find(t)] for t in texts],)
    return add_columns(docs, [text], "findings array<struct<kind string, start int, end int, score double, basic boolean>>", compute, drop=(text,))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the kind in place of personal data in ``text``."""
    return add_columns(docs, [text], f"`{text}` string", lambda texts: ([*map(masked, texts)],)).select(*docs.columns)
