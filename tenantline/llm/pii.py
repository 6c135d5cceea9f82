"""Personal data in texts, plain or disguised, with its place in the original.

Plain identifiers are found by pattern.  Disguised ones are found by transducers
that rewrite a text while keeping, for every character they put out, the source
characters it came from: look-alike letters become ASCII, "at" and "dot" spelled
out in an address become signs, and spelled digits become digits.  What the
patterns find in the rewritten text is mapped back to source offsets.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import tables

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Addresses and card numbers lie within a stretch of digits and these signs.
_NUMERIC = re.compile(r"[0-9][0-9 .-]{5,}")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text: str) -> list[Span]:
    """Identifiers written plainly: leftmost and non-overlapping within each kind."""
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            found.append(Span(start, 0, done))
        else:
            done = max(done, at + 1)  # no local part reaches back over this sign
        at = text.find("@", at + 1)
    for stretch in _NUMERIC.finditer(text):
        a, b = stretch.span()
        for m in _IP.finditer(text, a, b):
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.groups()):
                found.append(Span(m.start(), 1, m.end()))
        for m in _CARD.finditer(text, a, b):
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGITS.findall(m.group())) <= 15:
                found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


# Letters that look like ASCII ones: Cyrillic, then Greek, each beside its twin.
_TWINS = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅ" + "οινΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                  "aeopcyxijsdhABEKMHOPCTXIJS" + "oivABEZHIKMNOPTYX"))
_LOOKALIKE = {ord(k): v for k, v in _TWINS.items()} | {0xFF01 + i: chr(0x21 + i) for i in range(94)}
_LOOKALIKE |= {0x2010: "-", 0x2011: "-", 0x2013: "-", 0x2024: ".", 0x3002: ".", 0xA0: " "}
_LOOKALIKE |= {base + d: str(d) for base in (0x0660, 0x06F0, 0x0966) for d in range(10)}
_LOOKS = re.compile("[" + "".join(map(re.escape, map(chr, _LOOKALIKE))) + "]")
_INVISIBLE = re.compile("[­​-‍⁠﻿]+")

# Digits as words in English, German, French and Spanish.
_SPELLED = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8, "nine": 9,
    "null": 0, "eins": 1, "zwei": 2, "drei": 3, "vier": 4, "fünf": 5, "sechs": 6, "sieben": 7, "acht": 8, "neun": 9,
    "zéro": 0, "un": 1, "deux": 2, "trois": 3, "quatre": 4, "cinq": 5, "sept": 7, "huit": 8, "neuf": 9,
    "cero": 0, "uno": 1, "dos": 2, "tres": 3, "cuatro": 4, "cinco": 5, "seis": 6, "siete": 7, "ocho": 8, "nueve": 9,
}
_DIGIT_WORD = "|".join(sorted(_SPELLED, key=lambda w: (-len(w), w)))
_AT_WORD, _DOT_WORD = "at|arroba|arobase", "dot|punkt|punto"
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_AT = rf"(?:{_OPEN}(?:{_AT_WORD}|@){_CLOSE}|\s+(?:{_AT_WORD}|@)\s+)"
_DOT = rf"(?:{_OPEN}(?:{_DOT_WORD}|\.){_CLOSE}|\s+(?:{_DOT_WORD})\s+)"
_NAME = r"[A-Za-z0-9_%+-]+"
# A disguised address disguises its sign, and a dot too unless the sign is in brackets or the name before a
# spelled-out sign has a digit, dot or underscore, as words of a sentence don't.  Names without an address after them are
# matched as well, so that no text is gone over once for each of its names.
_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9._%+-])(?P<name>{_NAME}(?:(?:\.|{_DOT}){_NAME})*+)"
    rf"(?P<rest>{_OPEN}(?:{_AT_WORD}|@){_CLOSE}[A-Za-z0-9-]+(?:(?:\.|{_DOT})[A-Za-z0-9-]+)+"
    rf"|{_AT}[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*{_DOT}[A-Za-z0-9-]+(?:(?:\.|{_DOT})[A-Za-z0-9-]+)*"
    rf"|@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*{_DOT}[A-Za-z0-9-]+(?:(?:\.|{_DOT})[A-Za-z0-9-]+)*"
    rf"|(?P<bare>\s+(?:{_AT_WORD})\s+[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{{2,}}(?![A-Za-z0-9-])))?", re.I)
_TELLING_NAME = re.compile(r"[A-Za-z][0-9_]|[0-9_.][A-Za-z]")
_BARE_SIGN = re.compile(rf"\s(?:{_AT_WORD})\s+[A-Za-z0-9-]{{1,63}}\.[A-Za-z0-9]", re.I)
_ADDRESS_SIGN = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})", re.I)
_BRACKETED = re.compile(rf"[\[({{<]\s*(?:{_AT_WORD}|@|{_DOT_WORD}|\.)\s*[\])}}>]", re.I)
_NUMBER_RUN = re.compile(
    rf"(?<!\w)(?:plus\s+|\+\s*)?(?:{_DIGIT_WORD}|[0-9]++)(?:(?:[\s,.()-]|{_DOT_WORD})*+(?:{_DIGIT_WORD}|[0-9]++)(?!\w))+", re.I)
_NUMBER_PART = re.compile(rf"(?P<digit>{_DIGIT_WORD})|(?P<plus>plus\s+|\+\s*)|\s*(?P<dot>{_DOT_WORD}|\.)\s*|(?P<gap>[\s,()-]+)", re.I)


# To tell quickly whether a text spells out a dot or several digits: its words as bytes.
_APART = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_DOTS = frozenset(w.encode() for w in _DOT_WORD.split("|"))
_DIGIT_WORDS = frozenset(w.encode() for w in _SPELLED)
_TELLING = _DOTS | _DIGIT_WORDS


def _spelled(text: str) -> tuple[bool, bool]:
    """Whether the text has a spelled-out dot, and three digit words close together."""
    words = text.encode().translate(_APART).split()
    found = _TELLING.intersection(words)
    if not found - _DOTS:
        return bool(found), False
    at = [i for i, w in enumerate(words) if w in _DIGIT_WORDS]
    near = any(c - a <= 40 and all(w in _TELLING or w.isdigit() for w in words[a:c]) for a, c in zip(at, at[2:]))
    return not found.isdisjoint(_DOTS), near


class Rewritten:
    """A text with the source range of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = range(len(text))
        self.ends = range(1, len(text) + 1)

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Put ``new`` for each ``[start, end)``; edits are in order and apart."""
        if not edits:
            return
        text, starts, ends, done = [], [], [], 0
        for a, b, new in [*edits, (len(self.text), len(self.text), "")]:
            text += (self.text[done:a], new)
            starts += self.starts[done:a]
            ends += self.ends[done:a]
            if new:
                starts += [self.starts[a]] * len(new)
                ends += [self.ends[b - 1]] * len(new)
            done = b
        self.text, self.starts, self.ends = "".join(text), starts, ends

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def _address_edits(text: str) -> list[tuple[int, int, str]]:
    return [(m.start() + s.start(), m.start() + s.end(), "@" if s.lastgroup == "at" else ".")
            for m in _ADDRESS.finditer(text) if m["rest"] and (not m["bare"] or _TELLING_NAME.search(m["name"]))
            for s in _ADDRESS_SIGN.finditer(m.group())]


def _number_edits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for m in _NUMBER_RUN.finditer(text):
        run = m.group()
        if len(re.findall(rf"\b(?:{_DIGIT_WORD})\b", run, re.I)) < 3:
            continue
        for p in _NUMBER_PART.finditer(run):
            kind = p.lastgroup
            new = {"digit": lambda: str(_SPELLED[p.group().lower()]), "plus": lambda: "+",
                   "dot": lambda: ".", "gap": lambda: ""}[kind]()
            edits.append((m.start() + p.start(), m.start() + p.end(), new))
    return edits


def disguised(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that only the rewritten text shows, unless they lie within a ``known`` one."""
    looks = not text.isascii() and (_LOOKS.search(text) or _INVISIBLE.search(text))
    dots, digits = _spelled(text)
    signs = dots or _BRACKETED.search(text) or _BARE_SIGN.search(text)
    if not looks and not signs and not digits:
        return []
    out = Rewritten(text)
    if looks:
        out.text = out.text.translate(_LOOKALIKE)  # one character for one
        out.replace([(*m.span(), "") for m in _INVISIBLE.finditer(out.text)])
    if looks or signs:
        out.replace(_address_edits(out.text))
    if looks or digits:
        out.replace(_number_edits(out.text))
    if out.text == text:
        return []
    found, starts = [], [s.start for s in known]
    reach = list(accumulate((s.end for s in known), max))
    for s in plain(out.text):
        start, end = out.source(s.start, s.end)
        before = bisect_right(starts, start)
        if out.text[s.start:s.end] != text[start:end] and not (before and reach[before - 1] >= end):
            found.append(Span(start, s.kind, end))
    return sorted(found)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])


def _finder(keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in tables.pieces(batches):
            rows = []
            for text in texts:
                base = plain(text) if text else []
                more = disguised(text, base) if text else []
                both = sorted([(*s, True) for s in base] + [(*s, False) for s in more])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, k, b, p in both])
            columns = [part.column(0), pa.array(rows, pa.list_(_SPAN)), part.column(1)]
            names = ["id", "spans", "text"]
            yield pa.RecordBatch.from_arrays(columns[:2 + keep_text], names[:2 + keep_text])

    return run


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep_text: bool = False) -> DataFrame:
    """One row per input row: id and ``spans`` (kind, start, end, plain) in code points.

    Spans are ordered by start, then kind.  ``plain`` tells identifiers written
    as they are from disguised ones, which may reach beyond a plain one but
    never lie within it.  A null
    or empty text has no spans; repeated rows are each searched.
    """
    schema = tables.with_id(docs.schema[id_col].dataType, "spans array<struct<kind:string,start:long,end:long,plain:boolean>>"
                            + ", text string" * keep_text)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _finder(keep_text), schema).withColumnRenamed("id", id_col)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    Of overlapping spans the first gives the mark, and all their characters go.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        gap = F.substr(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(acc["out"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">")))))
            .otherwise(acc["out"]).alias("out"))

    pieces = F.aggregate(spans, start, step, lambda acc: F.concat(
        F.array_join(acc["out"], ""), F.substr(text, (acc["at"] + 1).cast("int"))))
    return F.when(F.size(spans) > 0, pieces).otherwise(text)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every identifier of every document: counts by kind, a digest of the plain ones, all spans."""
    found = find_identifiers(tables.read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["plain"])

    def of(kind: str) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == kind

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(F.filter(base, of(k))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["plain"])).cast("long").alias("n_disguised"))
