"""Passages of a benchmark found in documents through one FM-index per shard of text.

A task gathers documents until a shard holds enough words, numbers the words the
benchmark uses, and builds the shard's Burrows-Wheeler transform over them.  All
benchmark windows are then searched backwards at once with the ranks of a wavelet
matrix; their occurrences are located by walking to sampled suffix positions, and
overlapping occurrences merge into spans to remove.  Stretches of other words
cannot hold a window, so they are left out of the index.

The documents are read once and never shuffled.  The benchmark is the stated set
of queries: it reaches the tasks in blocks of at most ``BLOCK_BYTES`` of text, one
pass over the documents per block, so that its size is bounded however large the
benchmark grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import tables
from tenantline.session import checkpoint_dir

WINDOW = 10
BLOCK_BYTES = 16 << 20
SHARD_WORDS = 1_000_000
SAMPLE_EVERY = 16

# Words are runs of 0-9, a-z and everything beyond ASCII, after lower-casing A-Z.
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORDS).split() if text else []


class WaveletMatrix:
    """Ranks of symbols in a sequence: how often ``c`` occurs before position ``i``."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels, self.starts = [], np.zeros(1 << bits, dtype=np.int64)
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((shift, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        first = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        self.starts[symbols[first]] = first

    def rank(self, c: np.ndarray, i: np.ndarray) -> np.ndarray:
        for shift, before, zeros in self.levels:
            ones = before[i]
            i = np.where((c >> shift) & 1, zeros + ones, i - ones)
        return i - self.starts[c]


class FMIndex:
    """Full-text index of stretches of word numbers; 0 ends each stretch."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        ends = text == 0
        # Ends differ from each other, so no comparison of suffixes runs past one.
        order = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + int(ends.sum()))
        suffixes, step = np.argsort(order, kind="stable"), 1
        ranked = order[suffixes]
        rank = np.empty(n, dtype=np.int64)
        rank[suffixes] = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]])
        while rank[suffixes[-1]] < n - 1:
            after = np.zeros(n, dtype=np.int64)
            after[:n - step] = rank[step:] + 1
            key = rank * (n + 1) + after
            suffixes = np.argsort(key, kind="stable")
            ranked = key[suffixes]
            rank[suffixes] = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]])
            step *= 2
        self.bwt = text[suffixes - 1].astype(np.int64)
        bits = max(1, int(text.max()).bit_length())
        self.before = np.zeros((1 << bits) + 1, dtype=np.int64)
        np.cumsum(np.bincount(text, minlength=1 << bits), out=self.before[1:])
        self.ranks = WaveletMatrix(self.bwt, bits)
        kept = (suffixes % SAMPLE_EVERY == 0) | (self.bwt == 0)
        self.sampled = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(kept, out=self.sampled[1:])
        self.positions = suffixes[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``[low, high)`` of each phrase; phrases are right-aligned in the matrix."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.bwt), dtype=np.int64)
        live = np.arange(len(phrases))
        for k in range(1, phrases.shape[1] + 1):
            live = live[(low[live] < high[live])]
            now = live[lengths[live] >= k]
            c = phrases[now, -k]
            known = c < len(self.before) - 1
            high[now[~known]] = low[now[~known]]
            now, c = now[known], c[known]
            low[now] = self.before[c] + self.ranks.rank(c, low[now])
            high[now] = self.before[c] + self.ranks.rank(c, high[now])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix."""
        out, steps = np.empty(len(rows), dtype=np.int64), 0
        todo = np.arange(len(rows))
        while len(todo):
            at = self.sampled[rows]
            hit = self.sampled[rows + 1] > at
            out[todo[hit]] = self.positions[at[hit]] + steps
            todo, rows = todo[~hit], rows[~hit]
            c = self.bwt[rows]
            rows = self.before[c] + self.ranks.rank(c, rows)
            steps += 1
        return out


class Phrases:
    """The distinct windows of some benchmark items, with the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for i in range(max(1, len(codes) - window + 1) if codes else 0):
                owners.setdefault(tuple(codes[i:i + window]), set()).update([name] if name is not None else [])
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(x) for x in owners], dtype=np.int64)
        self.codes = np.zeros((len(owners), window), dtype=np.int64)
        for row, x in zip(self.codes, owners):
            row[window - len(x):] = x


def _search(phrases: Phrases, codes: list[np.ndarray]) -> tuple[list[np.ndarray], list[set[str]]]:
    """For each document: which words lie in an occurrence, and the items that occur."""
    sizes = np.array([len(c) for c in codes], dtype=np.int64)
    covered = [np.zeros(n, dtype=bool) for n in sizes]
    items: list[set[str]] = [set() for _ in codes]
    if not len(phrases.lengths) or not sizes.sum():
        return covered, items
    # One 0 after each document keeps windows from crossing documents.
    text = np.concatenate([x for c in codes for x in (c, np.zeros(1, dtype=np.int32))])
    known = np.r_[0, text != 0, 0]
    begins, ends = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
    long = ends - begins >= phrases.lengths.min()
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return covered, items
    lengths = ends - begins + 1  # with the 0 or unknown word that ends the stretch
    kept_at = np.cumsum(lengths) - lengths
    source = np.arange(lengths.sum()) + np.repeat(begins - kept_at, lengths)
    index = FMIndex(text[source])
    low, high = index.search(phrases.codes, phrases.lengths)
    found = np.flatnonzero(low < high)
    times = (high - low)[found]
    if not len(found):
        return covered, items
    window = np.repeat(found, times)
    rows = np.arange(times.sum()) + np.repeat(low[found] - (np.cumsum(times) - times), times)
    at = source[index.locate(rows)]
    marks = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(marks, at, 1)
    np.add.at(marks, at + phrases.lengths[window], -1)
    hit = np.cumsum(marks[:-1]) > 0
    offsets = np.cumsum(sizes + 1) - (sizes + 1)
    doc = np.searchsorted(offsets, at, side="right") - 1
    for d in np.unique(doc):
        covered[d] = hit[offsets[d]:offsets[d] + sizes[d]]
    for d, w in np.unique(np.stack([doc, window], axis=1), axis=0).tolist():
        items[d].update(phrases.owners[w])
    return covered, items


def _spans(text: str, covered: np.ndarray) -> list[dict[str, int]]:
    """Code-point spans from the first to the last word of each covered stretch."""
    import re

    words = [m.span() for m in re.finditer("[0-9A-Za-z\x80-\U0010ffff]+", text)]
    edges = np.diff(np.r_[0, covered, 0])
    return [{"start": words[a][0], "end": words[b - 1][1]}
            for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))]


_FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _scanner(phrases: Phrases, keep_text: bool):
    def result(parts: list, texts: list, codes: list) -> Iterator[pa.RecordBatch]:
        covered, items = _search(phrases, codes)
        ids = pa.concat_arrays([p.column(0) for p in parts])
        columns = [
            ids,
            pa.array([len(c) for c in codes], pa.int64()),
            pa.array([int(c.sum()) for c in covered], pa.int64()),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            pa.array([_spans(t, c) if c.any() else [] for t, c in zip(texts, covered)], pa.list_(_SPAN)),
        ] + [pa.array(texts, pa.string())] * keep_text
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_hit", "items", "spans", "text"][:len(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = phrases.vocabulary.get
        parts, texts, codes, held = [], [], [], 0
        for part, strings in tables.pieces(batches):
            for text in strings:
                words = words_of(text)
                codes.append(np.fromiter(map(number, words, repeat(0)), dtype=np.int32, count=len(words)))
                held += len(words)
            parts.append(part)
            texts += strings
            if held >= SHARD_WORDS:
                yield from result(parts, texts, codes)
                parts, texts, codes, held = [], [], [], 0
        if parts:
            yield from result(parts, texts, codes)

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  keep_text: bool = False) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``items`` and the ``spans`` to remove.

    A window is ``window`` consecutive words of an item, or a whole shorter
    item.  Null and empty texts have no words; items without words are never
    found; items without an id mark words but are not named.  Repeated
    documents are each judged, repeated items are named once, and an empty
    benchmark leaves every document clean.  ``keep_text`` adds the text.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("words")).distinct()
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = 1 + 2 * total // BLOCK_BYTES
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if blocks == 1:
        phrases = Phrases([tuple(r) for r in items.collect()], window)
        found = source.mapInArrow(_scanner(phrases, keep_text), tables.with_id(
            source.schema["id"].dataType, _FOUND + ", text string" * keep_text))
    else:
        found = _in_blocks(source, items, blocks, window)
        found = found if keep_text else found.drop("text")
    return found.withColumnRenamed("id", id_col)


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the characters of its ``spans``, which are in order and apart."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    pieces = F.aggregate(spans, start, lambda acc, s: F.struct(s["end"].alias("at"), F.concat(acc["out"], F.array(
        F.substr(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")))).alias("out")),
        lambda acc: F.concat(F.array_join(acc["out"], ""), F.substr(text, (acc["at"] + 1).cast("int"))))
    return F.when(F.size(spans) > 0, pieces).otherwise(text)


def _in_blocks(source: DataFrame, items: DataFrame, blocks: int, window: int) -> DataFrame:
    """One pass per block of a large benchmark; the spans found so far travel with the text."""
    so_far = source.withColumns({"seen": F.array().cast("array<struct<start:long,end:long>>"),
                                 "named": F.array().cast("array<string>")})
    block_of = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    for b in range(blocks):
        phrases = Phrases([tuple(r) for r in items.where(block_of == b).collect()], window)
        packed = so_far.select(F.struct("id", "seen", "named").alias("id"), "text")
        found = packed.mapInArrow(_scanner(phrases, True), tables.with_id(packed.schema["id"].dataType, _FOUND + ", text string"))
        so_far = found.select(
            "id.id", "text", F.concat("id.seen", "spans").alias("seen"),
            F.array_union("id.named", "items").alias("named"), "n_words").checkpoint(eager=True)
    ordered = F.array_sort("seen")
    # Spans of several blocks may overlap: join those that touch, then count their words.
    merged = F.aggregate(ordered, F.array().cast("array<struct<start:long,end:long>>"), lambda acc, s: F.when(
        (F.size(acc) > 0) & (F.element_at(acc, -1)["end"] >= s["start"]),
        F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(
            F.element_at(acc, -1)["start"].alias("start"),
            F.greatest(F.element_at(acc, -1)["end"], s["end"]).alias("end"))))).otherwise(F.concat(acc, F.array(s))))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + F.regexp_count(
        F.substr("text", s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")),
        F.lit("[0-9A-Za-z\\x{80}-\\x{10FFFF}]+")))
    return so_far.withColumn("spans", merged).select(
        "id", "n_words", hit.alias("n_hit"), F.array_sort("named").alias("items"), "spans", "text")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = find_passages(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
