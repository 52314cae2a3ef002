"""Finding and masking personal data.

Regular expressions propose spans, checks confirm them (Luhn for cards, mod-97
for account numbers, value ranges for addresses), and words nearby raise or
lower the score. E-mail and IP addresses, card numbers and international phone
numbers are personal data wherever they pass their check. Weaker patterns, such
as a phone number without a country code, count only next to a word that
explains them.

Every pattern is applied so that its time is linear in the text: digits are
searched for once, and the number patterns look only at the stretches found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans are listed.
STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "iban", "local_phone", "national_id")
SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"

KEEP_SCORE = 0.5
_CONTEXT_CHARS = 40
_CONTEXT_GAIN = 0.3
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[+0-9][ ().0-9+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+-])[0-9]{3}[) .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
# Length of an account number without spaces, and the countries that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_REST = {
    country: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
    for length, countries in _IBAN_LENGTHS.items()
    for country in countries.split()
}
# For other countries, the number is taken to go on as far as it can.
_IBAN_REST_ELSEWHERE = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# Score of a span that passed its check, before its surroundings are read.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "national_id": 0.3}
# Words that explain a number of each kind.
_CONTEXT = {
    "email": re.compile(r"mail|contact", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|credit|carte|karte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|\btel|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
    "local_phone": re.compile(r"phone|call|\btel|mobile|fax", re.I),
    "national_id": re.compile(r"\bssn\b|social security|national id|taxpayer", re.I),
}


def luhn_valid(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def mod97_valid(account: str) -> bool:
    """Whether an account number's check digits fit (ISO 7064, remainder 1)."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _accounts(text: str) -> list[tuple[int, int]]:
    """Account numbers with valid check digits, each cut to its country's length."""
    found, at = [], 0
    while start := _IBAN_START.search(text, at):
        at = start.end()
        rest = _IBAN_REST.get(start[1], _IBAN_REST_ELSEWHERE).match(text, at)
        if rest and mod97_valid(text[start.start() : rest.end()]):
            at = rest.end()
            found.append((start.start(), at))
    return found


def _outside(weak: list[tuple[str, int, int]], strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The weak spans that no strict one overlaps: none that starts before their end reaches past their start."""
    by_start = sorted((s, e) for _, s, e in strict)
    starts, reach = [s for s, _ in by_start], [0, *accumulate((e for _, e in by_start), max)]
    return [w for w in weak if reach[bisect_left(starts, w[2])] <= w[1]]


def find_personal_data(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of each span, by kind and then start; offsets count characters.

    Spans of the strict kinds never overlap others of their kind. A span of a
    weaker kind is left out where a strict one overlaps it.
    """
    text = text or ""
    spans = [("email", s, e) for s, e in _emails(text)]
    weak = []
    for stretch in _NUMERIC.finditer(text):
        start, end = stretch.span()
        if end - start < 7:
            continue
        for m in _IP.finditer(text, start, end):
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split(".")):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text, start, end):
            if 16 <= len(digits := _digits(m.group())) <= 19 and luhn_valid(digits):
                spans.append(("card", *m.span()))
        for m in _PHONE.finditer(text, start, end):
            if 8 <= len(_digits(m.group())) <= 15:
                spans.append(("phone", *m.span()))
        weak += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text, start, end)]
        weak += [("national_id", *m.span()) for m in _NATIONAL_ID.finditer(text, start, end)]
    weak += [("iban", s, e) for s, e in _accounts(text)]
    spans += _outside(weak, spans)

    scored = []
    for kind, start, end in spans:
        near = text[max(0, start - _CONTEXT_CHARS) : start] + " " + text[end : end + _CONTEXT_CHARS]
        score = _SCORES[kind] + _CONTEXT_GAIN * bool(_CONTEXT[kind].search(near))
        if score >= KEEP_SCORE:
            scored.append((kind, start, end, round(min(score, 1.0), 2)))
    return sorted(scored, key=lambda s: (KINDS.index(s[0]), s[1]))


def mask_personal_data(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    if not text:
        return text
    parts, done = [], 0
    for kind, start, end, _ in sorted(find_personal_data(text), key=lambda s: s[1]):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column, as an array of structs.

    A null or empty text has none. Offsets count characters, end exclusive.
    """

    @F.pandas_udf(SPANS_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "score")
        return pd.Series([[dict(zip(names, s)) for s in find_personal_data(t)] for t in texts], dtype=object)

    return find(text)


def masked(text: Column) -> Column:
    """A text column with its personal data masked. Nulls stay null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([mask_personal_data(t) for t in texts], dtype=object)

    return mask(text)
