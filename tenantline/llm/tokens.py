"""Token counts of texts under a byte-level BPE vocabulary.

The count equals what the tokenizer library gives for the same file without
added begin or end tokens.  Texts are cut into pre-tokens by the vocabulary's
split pattern; the distinct pre-tokens of a piece of text are held together as
one ragged numpy array and merged in step: in every round each sequence applies
its own lowest-ranked pair, and the symbols that survive are counted.  Counts of
short pre-tokens are remembered within a task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import tables

#: How the byte-level pre-tokenizer cuts text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same cuts for texts of Latin letters only, written out for the standard
#: library's faster matcher: letters, numbers and white space below U+0250.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_SPLIT = (rf" ?[{_L}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{_N}]+| ?[^{_S}{_L}{_N}]+"
               rf"|[{_S}]+(?![^{_S}])|[{_S}]+")
TOKEN_LIMIT = 1024

_REMEMBERED = 400_000  # pre-tokens whose counts a task keeps
_REMEMBERED_LENGTH = 48
_NONE = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeTable:
    """Pair ranks of a BPE vocabulary in an open-addressed hash table that numpy can probe."""

    BITS = 20

    def __init__(self, definition: dict):
        model, pre = definition["model"], definition.get("pre_tokenizer") or {}
        if model.get("type", "BPE") != "BPE" or pre.get("type") != "ByteLevel" or definition.get("normalizer"):
            raise ValueError("token counts need a byte-level BPE vocabulary without a normalizer")
        vocab = model["vocab"]
        self.first = np.array([vocab[c] for c in _byte_letters()], dtype=np.int32)
        self.special = [t["content"] for t in definition.get("added_tokens", [])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        self.keys = np.full(1 << self.BITS, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.BITS, _NONE, dtype=np.int32)
        left, slots = np.arange(len(keys)), self._slots(keys)
        self.probes = 0
        while len(left):  # place what finds a free slot, move the others on by one
            free = self.keys[slots[left]] < 0
            _, winners = np.unique(slots[left[free]], return_index=True)
            placed = left[free][winners]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], placed
            left = np.setdiff1d(left, placed)
            slots[left] = (slots[left] + 1) & ((1 << self.BITS) - 1)
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.BITS)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the largest int where the pair never merges."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], _NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.BITS) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols left of each word after all merges."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        counts = lengths.copy()
        word = np.flatnonzero(lengths > 1)
        symbols = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        symbols = symbols[np.repeat(lengths > 1, lengths)]
        lengths = lengths[word]
        ends = np.cumsum(lengths)
        ranks = np.full(len(symbols), _NONE, dtype=np.int32)
        ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[ends - 1] = _NONE
        while len(word):
            lowest = np.minimum.reduceat(ranks, ends - lengths)
            done = lowest == _NONE
            if done.any():
                counts[word[done]] = lengths[done]
                keep = np.repeat(~done, lengths)
                symbols, ranks = symbols[keep], ranks[keep]
                word, lengths, lowest = word[~done], lengths[~done], lowest[~done]
                ends = np.cumsum(lengths)
                if not len(word):
                    break
            owner = np.repeat(np.arange(len(word)), lengths)
            at = np.flatnonzero(ranks == lowest[owner])
            # In a run such as "aaa" the pairs overlap: take every other one from the left.
            fresh = np.r_[True, np.diff(at) > 1]
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            gone = np.bincount(owner[at], minlength=len(word))
            # A merged symbol now ends where its right half ended.
            new_at = at - np.arange(len(at))
            symbols, ranks = symbols[keep], ranks[keep]
            lengths = lengths - gone
            ends = np.cumsum(lengths)
            stale = np.r_[new_at, new_at[new_at > 0] - 1]
            inner = stale[stale < len(symbols) - 1]
            ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
            ranks[ends - 1] = _NONE
        return counts


def _counter(table: MergeTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find_any, find_latin = regex.compile(SPLIT).findall, re.compile(LATIN_SPLIT).findall
        beyond_latin = re.compile("[^\\x00-ɏ]").search
        special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None
        known: dict[str, int] = {}
        for part, texts in tables.pieces(batches, chars=1_000_000):
            words, added = [], []
            for text in texts:
                text, extra = text or "", 0
                find = find_any if beyond_latin(text) else find_latin
                spans = [text]
                if special and special.search(text):
                    spans = special.split(text)
                    extra = len(spans) - 1
                words.append([w for s in spans for w in find(s)] if extra else find(text))
                added.append(extra)
            new = list(set().union(*words).difference(known))
            fresh = dict(zip(new, table.count([w.encode() for w in new]).tolist())) if new else {}
            known.update(fresh)
            totals = [sum(map(known.__getitem__, w)) + x for w, x in zip(words, added)]
            if len(known) > _REMEMBERED:
                known.clear()
            else:
                for w in new:
                    if len(w) > _REMEMBERED_LENGTH:
                        del known[w]
            sizes = [len(t.encode()) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes`` and ``n_tokens``.

    ``vocabulary`` is the path of a byte-level BPE vocabulary in JSON, read
    once where the job is started.  A null or empty text has no bytes and no
    tokens; repeated rows are counted each; an empty table gives no rows.
    Special strings inside a text count as one token, as the library does by
    default.
    """
    with open(vocabulary, encoding="utf-8") as f:
        table = MergeTable(json.load(f))
    schema = tables.with_id(docs.schema[id_col].dataType, "n_bytes long, n_tokens long")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _counter(table), schema).withColumnRenamed("id", id_col)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(tables.read(spark, folder, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
