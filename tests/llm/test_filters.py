"""Filter counts of every order against a plain recount, with copies that arrive before their originals."""

import itertools
import re
from collections import Counter

from tenantline.llm import filters

SCHEMA = "doc_id long, text string, lang string, n long, mask int"  # with columns that clash with inner names
LABELS = "doc_id long, quality int, toxic int"


def plain_mask(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             re.search("[#$%&*|]", text), earlier]
    return sum(1 << i for i, f in enumerate(fails) if f)


def plain_report(rows, labels):
    """Each filter at each step of every order: the columns after ``step``."""
    rows = [(2**63 - 1 if i is None else i, t or "", part or "") for i, t, part in rows]
    seen = [(part, plain_mask(t, any(u == t and j < i for j, u, _ in rows)),
             any(j == i and q == 1 for j, q, _ in labels), any(j == i and x == 1 for j, _, x in labels)) for i, t, part in rows]
    report = {(part, "".join(o), s): Counter() for part in {r[0] for r in seen} for o in itertools.permutations("ABCDE") for s in range(1, 6)}
    by_filter = Counter()
    for (part, order, step), row in report.items():
        bit, before = 1 << "ABCDE".index(order[step - 1]), sum(1 << "ABCDE".index(f) for f in order[:step - 1])
        for _, mask, good, toxic in (s for s in seen if s[0] == part):
            here = mask & bit and not mask & before
            row.update(kept=not mask & (bit | before), removed=bool(here), redundant=bool(mask & bit and mask & before),
                       unique_fails=mask == bit, good_lost=bool(here and good), toxic_lost=bool(here and toxic))
        by_filter[part, order[step - 1]] += row["removed"]
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {k: (*[int(v[n]) for n in names], by_filter[k[0], k[1][k[2] - 1]]) for k, v in report.items()}


def found(counters):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filters.compare_orders(counters).collect()}


def test_originals_give_way_to_smaller_ids(spark, words, tmp_path):
    copied, poor = words(120), words(20).upper() + " ###"
    first = [(9, copied, "a"), (8, copied, "b"), (9, copied, "a"), (7, poor, "a"), (1, None, None), (None, copied, "b"), (None, "alone", "b")]
    second = [(5, copied, "b"), (6, poor, None), (12, copied, "a"), (2, "", "b"), (3, words(150), "a")]
    third = [(4, copied, "a"), (30, poor, "a")]
    labels = [(9, 1, 0), (9, 0, 1), (5, 1, None), (None, 1, 1), (7, 0, 1), (99, 1, 1)]
    known = spark.createDataFrame(labels, LABELS)
    source, target = str(tmp_path / "in"), str(tmp_path / "out")

    def add(rows):
        spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def follow():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        return filters.follow(stream, known, target, buckets=3)

    add(first)
    add(second)  # two micro-batches
    assert found(follow()) == plain_report(first + second, labels)
    add(third)  # goes on where the first run stopped
    assert found(follow()) == plain_report(first + second + third, labels)
    assert found(follow()) == plain_report(first + second + third, labels)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
    assert found(filters.follow(stream, spark.createDataFrame([], LABELS), str(tmp_path / "out"), buckets=1)) == {}
