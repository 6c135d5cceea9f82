"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tenantline.llm import search


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")]


def plain_best(docs, items, best):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counted]
    documents, total = sum(n > 0 for n in lengths), sum(lengths)
    rows = []
    for item, query in items.items():
        scores = []
        for (i, counts), n in zip(counted, lengths):
            norm = 100 - 75 + 75 * n * documents // max(1, total)
            score = 0
            for term, times in Counter(query).items():
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                score += times * weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
            scores.append((-score, i is None, i or 0, i))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:best], 1) if s[0] < 0]
    return sorted(rows, key=str)


@pytest.mark.parametrize(("postings", "block_bytes"), [(1_000_000, 16 << 20), (40, 60)])
def test_best_documents(spark, words, monkeypatch, postings, block_bytes):
    monkeypatch.setattr(search, "POSTINGS", postings)  # small limits, so that few rows need several pieces and blocks
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    copied = words(30)
    texts = [None, "", " .-! ", "one", *[words(n) for n in range(5, 60)], *[copied] * 15, f"{copied} É漢 É漢", copied.upper(), words(3000)]
    docs = [((i * 37) % 101, t) for i, t in enumerate(texts)] + [(None, copied), (3, texts[-5]), (None, "É漢 x")]
    items = [("a", copied), ("b", f"{words(12)}, É漢! {words(4)}"), ("b", f"{words(12)}"), ("a", copied), ("none", None), ("no terms", "..."),
             ("unseen", "zzzzzz"), ("single", "One"), (None, words(6))]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, item int")
    asked = spark.createDataFrame(items, "item_id string, text string")
    wanted = {}
    for item, text in dict.fromkeys(items):
        wanted[item] = wanted.get(item, []) + plain_terms(text)
    found = search.best_documents(frame, asked, best=6)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_best(docs, wanted, 6)
    assert search.best_documents(frame.where("false"), asked).count() == 0
    assert search.best_documents(frame, asked.where("false")).count() == 0


def test_range_maximum():
    random = np.random.default_rng(1)
    impact = random.integers(0, 9, 50)
    index = search.Index(np.arange(50), np.zeros(50, np.int64), impact, 50, 1)
    begin, end = np.triu_indices(51)
    found = index.highest(begin, end)
    assert [(f if f < 0 else impact[f]) for f in found] == [max(impact[a:b], default=-1) for a, b in zip(begin, end)]


def test_few_documents_are_scored(monkeypatch):
    """Bounds leave out most documents when a few hold the rare terms."""
    random = np.random.default_rng(1)
    docs = 20_000
    doc = np.r_[np.arange(docs), random.choice(docs, 40, replace=False)]
    term = np.r_[np.zeros(docs, np.int64), np.ones(40, np.int64)]
    impact = np.where(term == 1, 10_000, random.integers(1, 100, len(doc)))
    index, split = search.Index(doc, term, impact, docs, 2), []
    highest = index.highest
    monkeypatch.setattr(index, "highest", lambda begin, end: split.append(len(begin)) or highest(begin, end))
    index.search(np.array([0, 1]), np.array([1, 1]), 10)
    assert sum(split) < docs / 10
