"""Operators that compare documents with each other, against brute force."""

import hashlib
import itertools
from collections import Counter

import numpy as np
import pytest

from tenantline.llm import mixing, neardup, shingles, substrings, vectors

SCHEMA = "doc_id long, text string, node string, group int"  # with columns that clash with inner names


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def components(ids, linked):
    label = list(range(len(ids)))
    for i, j in itertools.combinations(range(len(ids)), 2):
        if label[i] != label[j] and linked(i, j):
            a, b = label[i], label[j]
            label = [a if x == b else x for x in label]
    return [min(ids[j] for j in range(len(ids)) if label[j] == x) for x in label]


def near_copies(rng, words):
    base = words(120).split()
    copies = []
    for _ in range(60):
        edited = list(base)
        for _ in range(rng.randint(0, 5)):
            edited[rng.randrange(len(edited))] = "changed"
        copies.append(" ".join(edited))
    chain = [" ".join(words(100).split()) for _ in range(1)]
    for _ in range(8):  # each shorter than the last: only neighbours are alike
        chain.append(" ".join(chain[-1].split()[:-7]))
    return [None, "", "  ", "one two", "One  TWO", "three", *copies, *chain, base and " ".join(base), *[words(40) for _ in range(10)]]


def check_near_duplicates(spark, texts, percent):
    def runs(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [runs(t) for t in texts]
    ids = list(range(10, 10 + len(texts)))
    of = components(ids, lambda i, j: 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in zip(ids, texts)], SCHEMA)
    found = neardup.near_duplicates(docs, percent)
    assert rows_of(found) == sorted(((i, len(s), c, i == c) for i, s, c in zip(ids, sets, of)), key=str)


@pytest.mark.parametrize(("percent", "short", "block"), [(80, 200, 128), (85, 5, 8)])
def test_near_duplicates(spark, rng, words, monkeypatch, percent, short, block):
    monkeypatch.setattr(neardup, "SHORT_LIST", short)  # small limits, so that few rows count as a crowd
    monkeypatch.setattr(neardup, "BLOCK", block)
    check_near_duplicates(spark, near_copies(rng, words), percent)


def test_near_duplicates_around_a_common_passage(spark, rng, words):
    # Some texts have the passage's smallest hash among their lowest ten, some of their near copies don't.
    passage = next(p for p in iter(lambda: words(12), None) if 0.09 < next(shingles.shingle_sets([p], 5))[0] / 2**64 < 0.1)
    texts = []
    for _ in range(250):
        base = f"{words(46)} {passage} {words(46)}".split()
        for places in ([], [20], [8, 80, 92]):  # the second is a near copy of the first, the third of neither
            edited = list(base)
            for i in places:
                edited[i] = "changed"
            texts.append(" ".join(edited))
    check_near_duplicates(spark, texts, 85)


def test_near_duplicates_of_nothing(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 16)
    random = np.random.default_rng(2)
    centres = random.normal(size=(4, 12))
    rows = [(i, int(i % 2), (centres[i % 4] + random.normal(size=12) * random.choice([0.05, 0.2])).tolist()) for i in range(90)]
    rows += [(90, 0, rows[0][2]), (90, 0, rows[0][2]), (91, 1, [2 * x for x in rows[1][2]]), (92, None, rows[0][2]), (93, 0, None),
             (94, 0, [0.0] * 12), (95, 0, [float("nan")] * 12), (96, 0, [None] * 12), (97, 0, []), (98, 0, [1.0])]
    def unit(v):
        return np.array(v) / np.linalg.norm(v) if v and None not in v and np.isfinite(v).all() and any(v) else None
    units = [unit(v) for _, _, v in rows]

    def linked(i, j):
        return (rows[i][1] is not None and rows[i][1] == rows[j][1] and units[i] is not None and units[j] is not None
                and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.98)

    ids = [r[0] for r in rows]
    of = components(ids, linked)
    expected = [(ids[i], sum(linked(i, j) for j in range(len(rows)) if j != i), of[i], ids[i] == of[i]) for i in range(len(rows))]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert rows_of(vectors.similar_vectors(frame)) == sorted(expected, key=str)


def check_repeated_text(spark, ids, texts):
    starts = {}
    for i, t in zip(ids, texts):
        data = (t or "").encode()
        for a in range(len(data) - 49):
            if i is not None:
                starts[data[a:a + 50]] = min(i, starts.get(data[a:a + 50], i))
    expected = []
    for i, t in zip(ids, texts):
        data = (t or "").encode()
        gone = {b for a in range(len(data) - 49) if i is not None and starts[data[a:a + 50]] < i for b in range(a, a + 50)}
        kept = bytes(x for b, x in enumerate(data) if b not in gone)
        expected.append((i, len(data), sum(b - 1 not in gone for b in gone), hashlib.md5(kept).hexdigest()))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in zip(ids, texts)], SCHEMA)
    found = substrings.without_repeats(docs).selectExpr("doc_id", "n_bytes", "size(spans)", "md5(kept)")
    assert rows_of(found) == sorted(expected, key=str)
    return docs


def test_repeated_text(spark, words):
    line, long = words(20), words(400)
    texts = [long, line, f"{words(9)}\n{line}\n{words(9)}", long, None, "", "é" * 25, "é" * 30, "ab" * 60, "ab" * 40, line[:49], long[100:160] + line[:60], words(5000)]
    ids = [5, 3, 8, 9, 1, 2, 20, 21, 30, 31, 40, 41, 50]
    ids, texts = [*ids, 8, None], [*texts, line, long]
    docs = check_repeated_text(spark, ids, texts)
    assert substrings.without_repeats(docs.where("false")).count() == 0


def test_line_in_many_surroundings(spark, words, monkeypatch):
    earliest = substrings._earliest

    def watched(length):
        merge = earliest(length)

        def run(table):
            assert max(Counter(table.column("key").to_pylist()).values()) <= 60, "one key fills a group"
            return merge(table)

        return run

    monkeypatch.setattr(substrings, "_earliest", watched)
    monkeypatch.setattr(substrings, "_CROWD", 50)  # a small limit, so that few rows count as a crowd
    line, long = words(16), words(60)
    texts = [f"{words(12)} {line} {words(12)}" for _ in range(200)] + [f"{long} {i}" for i in range(40)]
    check_repeated_text(spark, [(7 * i) % 241 for i in range(len(texts))], texts)


def test_mix_meets_targets(spark, rng, words):
    rows = [(i, s, words(rng.randint(1, 60))) for s, n in (("big", 900), ("mid", 300), (None, 200), ("tiny", 4)) for i in range(n)]
    rows += [(7, "mid", "same words here")] * 5 + [(8, "mid", None), (None, "big", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mixing.plan_copies(docs, [1, 2, 3]).collect()
    assert plan and sorted(map(str, plan)) == sorted(map(str, mixing.plan_copies(docs, [1, 2, 3]).collect()))
    assert sum(r.rows for r in plan) == len(rows)
    total = sum(r.rows * r.size for r in plan)
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(total)
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        taken = sum((r.copies * r.rows + r.extra) * r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(taken - own[0].target) <= 60  # less than one document
        assert all(r.copies + (r.extra > 0) <= 3 for r in own)
    assert mixing.plan_copies(docs.where("false"), [1]).count() == 0


def test_rounding_keeps_each_documents_share_on_average(spark):
    # Many sources alike: one long document among short ones, each to be taken 0.3 times.
    groups = spark.range(3000).selectExpr(
        "id", "transform(sequence(0L, 20L), i -> named_struct('size', if(i = 0, 100L, 5L), 'id', id * 100 + i, 'p', 0.3D)) as rows")
    settled = groups.select(mixing._settle(groups["rows"], True, "bigint", 0).alias("x")).selectExpr("inline(x.whole)")
    means = settled.selectExpr("id % 100 as place", "cast(up as int) as up").groupBy("place").avg("up").collect()
    assert len(means) == 21
    for r in means:
        assert abs(r["avg(up)"] - 0.3) < 0.045, r  # over five deviations


def test_a_groups_centre_has_a_usual_length(spark):
    sizes = [90, 95, 100, 105, 110, 5000]  # the long text has all of its shingles in common with others
    rows = [(b"g", bytes([i]), n, n if n == 5000 else n - 10 + i) for i, n in enumerate(sizes)]
    centres = neardup._centres(spark.createDataFrame(rows, "group binary, node binary, n long, shared long"), 80)
    assert [bytes(r.centre) for r in centres.collect()] == [bytes([4])]


def test_tallies_count_every_value(spark, rng):
    values = [[rng.randrange(-2**63, 2**63) for _ in range(rng.randrange(5))] + [7] for _ in range(50)]
    each = spark.createDataFrame([(v,) for v in values], "apart array<long>").repartition(3)
    assert neardup._often(each).tolist() == np.bincount(
        np.array(sum(values, [])) & (neardup.COUNTERS - 1), minlength=neardup.COUNTERS).tolist()
