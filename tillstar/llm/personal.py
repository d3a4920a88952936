"""Personal data in texts: mail and IP addresses, card and phone numbers.

Plain identifiers are found by their patterns. Disguised ones ("joe [at] site
[dot] org", digits spelled as words, look-alike letters) are found by
rewriting the text to its plain form: each rewriting step is a small transducer
that keeps, for every character it writes, the source characters it stands for.
Spans found in the plain form are mapped back, so every span reported is one of
the text as given. A disguised span is added only where no plain one lies.

"joe at site.org" is an address and "meet at site.org" is not: a spelled "at" before
a domain with plain dots is taken for a sign unless an ordinary word stands before it.

Cases: a NULL or empty text has no spans; repeated rows give the same spans; an
empty table gives no rows. Spans count code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from tillstar.llm.words import map_rows

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end, index into KINDS

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_ALNUM = re.compile(r"[A-Za-z0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is only looked for where its run of digits starts, which keeps long
# runs linear and changes no match.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j",
    "ѕ": "s", "һ": "h", "ԁ": "d", "ԛ": "q", "ԝ": "w", "А": "A", "В": "B", "Е": "E", "К": "K",
    "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X", "І": "I", "Ј": "J",
    "Ѕ": "S", "α": "a", "ο": "o", "ν": "v", "ι": "i", "κ": "k", "ρ": "p", "υ": "u", "Α": "A",
    "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P",
    "Τ": "T", "Χ": "X", "Υ": "Y", "Ζ": "Z", "ı": "i", "ɡ": "g", "․": ".", "。": ".", "‐": "-",
    "‑": "-", "–": "-", "−": "-",
}
_UNSEEN = "­​‌‍⁠﻿"  # soft hyphen and zero-width characters
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

# Non-ASCII characters below U+0250 are mostly accented Latin letters.
_FOREIGN = re.compile("[ı­ɐ-῿ -⁯−。＀-￯\U0001d7ce-\U0001d7ff]")
_DIGIT_WORD = "|".join(DIGIT_WORDS)
# Digit words and numerals in a row.
_SPELLED = re.compile(rf"(?<!\w)(?:{_DIGIT_WORD}|[0-9]+)(?:[ ,.()-]{{1,2}}(?:{_DIGIT_WORD}|[0-9]+))+(?!\w)",
                      re.IGNORECASE)
MIN_SPELLED_DIGITS = 7
_SPELLED_PART = re.compile(rf"{_DIGIT_WORD}|[0-9]+", re.IGNORECASE)
_PLUS = re.compile(r"(?<!\w)plus (?=[0-9])", re.IGNORECASE)
_BRACKETED = re.compile(r"[ ]{0,2}[\[({<][ ]{0,2}(at|@|dot|\.)[ ]{0,2}[\])}>][ ]{0,2}", re.IGNORECASE)
_WORDED = re.compile(r" (?:([aA][tT]) (?=([A-Za-z0-9-]+(?:(?:\.| [dD][oO][tT] )[A-Za-z0-9-]+)+))"
                     r"|[dD][oO][tT] (?=[A-Za-z0-9]))")
_TOP_DOMAIN = re.compile(r"\.(?:[a-z]{2,}|[A-Z]{2,})$")
#: What tells an address spelled with "at" from prose: signs in the name, or such a word before it.
_NAME_SIGN = re.compile(r"[0-9._%+]")
_CONTACT = re.compile(r"\b(?:e-?mails?|mail|contact|reach|write to|address)\b[^.!?\n]{0,20}$", re.IGNORECASE)
#: Words that stand before "at" and a site's name in prose.
BEFORE_AT = frozenset(
    "a about again aimed all am and any anything are arrive arrived article available back based be been begin "
    "begins blog book bought but buy buying check click come crash currently data defined described details "
    "developed directly documentation donate download downloaded downloads early else error event everything "
    "exception explained fail failed fails file files find first for found free from further get go good had has "
    "have he held her here him hosted how i if in is it items join jobs just later launched learn line listed live "
    "located log login look looked looking looks made me meet meeting meets met more music not now of off on "
    "online only open or order ordered out over page people photos play please podcast point post posted posts "
    "price prices published purchase purchased read reading register registered released report reserve review "
    "reviews see seen sell shop shopping shown sign site sold something start started starting starts stay stop "
    "store stories story stream streaming subscribe talk that the them then there these they this those ticket "
    "tickets today together tomorrow tonight up updates us version video videos view visit was watch watching we "
    "website welcome were what when where which who work worked working works write writes written yesterday "
    "you".split())


def _luhn(digits: str) -> bool:
    twice = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    values = list(map(int, reversed(digits)))
    return (sum(values[::2]) + sum(twice[v] for v in values[1::2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping identifiers of each kind, in order of start."""
    spans: list[Span] = []
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and _LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        floor = found.end() if found else at + 1
        if found:
            spans.append((start, floor, 0))
        at = text.find("@", floor)
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((*m.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


class Rewritten:
    """A text in plain form; ``starts`` and ``ends`` give the source of each character."""

    def __init__(self, text: str):
        self.text = text
        self.starts: list[int] | range = range(len(text))
        self.ends: list[int] | range = range(1, len(text) + 1)

    def rewrite(self, edits: Iterable[tuple[int, int, str]]) -> None:
        """Replace stretches, given in order; what is written stands for the whole stretch."""
        parts: list[str] = []
        starts: list[int] = []
        ends: list[int] = []
        done = 0
        for start, end, new in edits:
            parts += self.text[done:start], new
            starts += self.starts[done:start]
            ends += self.ends[done:start]
            starts += [self.starts[start]] * len(new)
            ends += [self.ends[end - 1]] * len(new)
            done = end
        if parts:
            self.text = "".join(parts) + self.text[done:]
            self.starts = [*starts, *self.starts[done:]]
            self.ends = [*ends, *self.ends[done:]]


def _plain_letters(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _FOREIGN.finditer(text):
        char = m[0]
        if char in _UNSEEN:
            yield *m.span(), ""
        elif (digit := unicodedata.decimal(char, None)) is not None:
            yield *m.span(), str(digit)
        elif "！" <= char <= "～":  # full-width forms of ASCII
            yield *m.span(), chr(ord(char) - 0xFEE0)
        elif char in LOOKALIKES:
            yield *m.span(), LOOKALIKES[char]


def _plain_digits(text: str) -> Iterator[tuple[int, int, str]]:
    for run in _SPELLED.finditer(text):
        if run[0].lower() != run[0].upper():  # not numerals alone
            parts = [(*part.span(), DIGIT_WORDS.get(part[0].lower(), part[0]))
                     for part in _SPELLED_PART.finditer(text, *run.span())]
            if sum(len(digits) for *_, digits in parts) < MIN_SPELLED_DIGITS:
                continue
            for (start, end, digits), (after, _, others) in zip(parts, [*parts[1:], (0, 0, "")]):
                yield start, end, digits
                if len(digits) == len(others) == 1:
                    yield end, after, ""


def _plain_signs(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _BRACKETED.finditer(text):
        yield *m.span(), "@" if m[1].lower() in ("at", "@") else "."


def _plain_sign_words(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _WORDED.finditer(text):
        start = m.start()
        if not (start and _ALNUM.match(text, start - 1)):
            continue
        if not m[1]:
            yield *m.span(), "."
            continue
        while start and _LOCAL.match(text, start - 1):
            start -= 1
        if " " in m[2] or _TOP_DOMAIN.search(m[2]) and _is_name(text, start, m.start(), m.end() + len(m[2])):
            yield *m.span(), "@"


def _is_name(text: str, start: int, end: int, site_end: int) -> bool:
    """Whether what stands before "at" and a site is a mailbox, and not a word of the sentence."""
    name = text[start:end]
    if name.lower() in BEFORE_AT:
        return False
    alone = text[max(0, start - 1):start] in ("", "\n") and text[site_end:site_end + 1] in ("", "\n")
    return bool(alone or _NAME_SIGN.search(name) or _CONTACT.search(text[max(0, start - 32):start]))


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only in the plain form, as spans of the source."""
    plain = Rewritten(text)
    if not text.isascii():
        plain.rewrite(_plain_letters(plain.text))
    plain.rewrite(_plain_digits(plain.text))
    plain.rewrite((*m.span(), "+") for m in _PLUS.finditer(plain.text))
    plain.rewrite(_plain_signs(plain.text))
    plain.rewrite(_plain_sign_words(plain.text))
    if plain.text == text:
        return []
    return [(plain.starts[a], plain.ends[b - 1], kind) for a, b, kind in plain_spans(plain.text)]


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans with the disguised ones, in order."""
    plain = plain_spans(text or "")
    added = [s for s in (disguised_spans(text) if text else ())
             if not any(s[0] < b and a < s[1] for a, b, _ in plain)]
    return plain, sorted({*plain, *added}, key=lambda s: (s[0], s[2], s[1]))


def spell_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document: counts of plain identifiers, their digest, and all spans."""
    kind = docs.schema[id_col].dataType.simpleString()

    def find(rows: Iterator[tuple]) -> Iterable[tuple]:
        for key, text in rows:
            plain, spans = find_spans(text)
            counts = [sum(s[2] == k for s in plain) for k in range(len(KINDS))]
            yield (key, *counts, hashlib.sha256(spell_spans(plain).encode()).hexdigest(),
                   spell_spans(spans), len(spans) - len(plain))

    return map_rows(docs, [id_col, text_col], f"`{id_col}` {kind}, n_email long, n_ip long, "
                    "n_card long, n_phone long, base_sha256 string, spans string, "
                    "n_disguised long", find)


def mask(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in angle brackets."""
    spans = find_spans(text)[1]
    if not spans:
        return text
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += text[done:start], f"<{KINDS[kind]}>"
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns, with personal data masked in the text."""
    import pyarrow as pa

    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = pa.array(map(mask, batch.column(at).to_pylist()), batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), masked)

    return docs.mapInArrow(run, docs.schema)
