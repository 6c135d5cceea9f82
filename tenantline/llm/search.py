"""Ranked lexical search: the best documents for each of many queries.

Documents are read once to count the queries' terms in them, which gives the weight of
each term.  Then every task indexes the documents of its partition, piece by piece:

* A posting list holds a term's documents in order, each with its *impact*, what the term
  adds to the document's score.
* A sparse table over the list gives the largest impact between any two documents at once.

A search starts with the interval of all documents.  The sum of the largest impacts of the
query's terms bounds every score in it.  The interval with the highest bound is split at the
document with the largest impact; that one is scored in full, and what lies left and right of
it gets bounds of its own.  No document is missed: the search ends when no interval left can
hold a better one than those found.  Intervals are taken several at a time, so that numpy works
on whole arrays.

Only the best of each piece leave it, so what is shuffled does not depend on how common a term is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tenantline.llm import tables
from tenantline.session import checkpoint_dir

BEST = 10
#: Queries are answered in blocks of about so many bytes of text, one pass over the documents each.
BLOCK_BYTES = 16 << 20
#: An index holds about so many postings at a time.
POSTINGS = 1_000_000
MOST_AT_ONCE = 256

# Letters, digits and everything beyond ASCII make terms; A-Z count as a-z.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return text.encode().translate(_TERM_BYTES).split() if text else []


def _counter(places: dict[bytes, int]):
    """Per document: its number of terms, and which query terms it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in tables.pieces(batches):
            lengths, held = [], []
            for text in texts:
                words = terms(text)
                counts = Counter(map(places.get, words))
                counts.pop(None, None)
                lengths.append(len(words))
                held.append(counts)
            offsets = pa.array(np.cumsum([0, *map(len, held)]), pa.int32())
            which = pa.array([t for c in held for t in c], pa.int32())
            often = pa.array([n for c in held for n in c.values()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, which),
                 pa.ListArray.from_arrays(offsets, often)], ["id", "n", "terms", "counts"])

    return run


def term_weight(documents: int, holding: int) -> int:
    """Thousandths of the logarithm of how rare a term is."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_norm(length: int, documents: int, total: int) -> int:
    """A document's length in hundredths of the mean, a quarter of it fixed."""
    return 100 - 75 + 75 * length * documents // total


class Index:
    """Posting lists of some documents, given in order, with a range-maximum table over all of them."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int, vocabulary: int):
        self.docs = docs
        keys = term.astype(np.int64) * docs + doc
        order = np.argsort(keys)
        self.keys, self.doc = keys[order], doc[order]
        self.impact = np.r_[impact[order], 0]  # the last one stands for an empty range
        self.starts = np.searchsorted(self.keys, np.arange(vocabulary + 1, dtype=np.int64) * docs)
        longest = int(np.diff(self.starts).max(initial=1))
        self.level_of = np.frexp(np.arange(longest + 1))[1] - 1
        self.table = np.empty((self.level_of[-1] + 1, len(self.keys)), dtype=np.int32)
        self.table[0] = np.arange(len(self.keys))
        for level in range(1, len(self.table)):
            half, below = 1 << (level - 1), self.table[level - 1]
            self.table[level] = below
            self.table[level, :-half] = self._larger(below[:-half], below[half:])

    def _larger(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(self.impact[right] > self.impact[left], right, left)

    def highest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of the first largest impact of each range of postings, -1 if it is empty."""
        some = end > begin
        level = self.level_of[np.where(some, end - begin, 1)]
        begin, last = np.where(some, begin, 0), np.where(some, end - (1 << level), 0)
        return np.where(some, self._larger(self.table[level, begin], self.table[level, last]), -1)

    def search(self, query: np.ndarray, times: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``best`` documents with a score above 0 and their scores; of equal ones the first."""
        asked = self.starts[query + 1] > self.starts[query]
        query, times = query[asked], times[asked]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(query):
            return found, scores
        offsets = query.astype(np.int64) * self.docs

        def intervals(begin, end, first):
            top = self.highest(begin, end)
            most = self.impact[top] * times
            split = self.doc[top[np.arange(len(top)), most.argmax(axis=1)]]
            return [most.sum(axis=1), split, first, begin, end]

        open_ = intervals(self.starts[query][None], self.starts[query + 1][None], np.zeros(1, np.int64))
        at_once = 4
        while len(open_[0]):
            take = np.argsort(-open_[0], kind="stable")[:at_once]
            at_once = min(2 * at_once, MOST_AT_ONCE)
            _, split, first, begin, end = (x[take] for x in open_)
            place = np.searchsorted(self.keys, offsets + split[:, None])
            held = self.keys[np.minimum(place, len(self.keys) - 1)] == offsets + split[:, None]
            found = np.r_[found, split]
            scores = np.r_[scores, (np.where(held, self.impact[place], 0) * times).sum(axis=1)]
            order = np.lexsort((found, -scores))[:best]
            found, scores = found[order], scores[order]
            inner = intervals(np.r_[begin, place + held], np.r_[place, end], np.r_[first, split + 1])
            rest = np.delete(np.arange(len(open_[0])), take)
            open_ = [np.concatenate([old[rest], new]) for old, new in zip(open_, inner)]
            # An interval stays if it may hold a better document, or as good a one that comes first.
            least, last = (scores[-1], found[-1]) if len(found) == best else (0, -1)
            bound, first = open_[0], open_[2]
            stays = (bound > least) | ((bound == least) & (first < last))
            open_ = [x[stays] for x in open_]
        return found, scores


def _searcher(items: pa.Array, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, total: int, best: int):
    def answer(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).sort_by([("id", "ascending")]).combine_chunks()
        held = table.column("terms").combine_chunks()
        doc = np.repeat(np.arange(len(table)), np.diff(held.offsets.to_numpy()))
        term = held.flatten().to_numpy()
        often = table.column("counts").combine_chunks().flatten().to_numpy()
        norm = np.array([length_norm(n, documents, total) for n in table.column("n").to_pylist()], dtype=np.int64)
        impact = weights[term] * ((1_000_000_000 * often) // (1000 * often + 8 * norm[doc]))
        index = Index(doc, term, impact, len(table), len(weights))
        found = [index.search(query, times, best) for query, times in queries]
        item = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
        places, scores = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays(
            [items.take(pa.array(item)), table.column("id").combine_chunks().take(pa.array(places)), pa.array(scores)], ["item", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0
        for batch in batches:
            size = len(batch.column(2).flatten())
            if held and postings + size > POSTINGS:
                yield answer(held)
                held, postings = [], 0
            if size:
                held.append(batch)
                postings += size
        if held:
            yield answer(held)

    return run


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``best`` documents for each item: item id, ``rank`` from 1, document id and ``score``.

    A term counts as often as the item holds it.  Repeated items are answered once; rows with one
    id and different texts form one query.  Items without terms, or with none that any document
    holds, have no rows.  Documents of equal score rank by id, those without an id last.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * total // BLOCK_BYTES
    block_of = F.pmod(F.xxhash64("item"), F.lit(blocks))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    answers = [_answers(source, asked.where(block_of == b), best) for b in range(blocks)]
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _answers(source: DataFrame, asked: DataFrame, best: int) -> DataFrame:
    """``item``, ``id`` and ``score``: the best documents of every piece for one block of items."""
    queries: dict[object, Counter] = {}
    rows = asked.toArrow()
    for item, text in zip(rows.column("item").to_pylist(), rows.column("text").to_pylist()):
        queries.setdefault(item, Counter()).update(terms(text))
    places = {t: i for i, t in enumerate(sorted({t for q in queries.values() for t in q}))}
    kind = source.schema["id"].dataType
    counted = tables.written(source.mapInArrow(_counter(places), tables.with_id(kind, "n long, terms array<int>, counts array<long>")))
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = np.zeros(len(places), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = term_weight(documents, row["count"])
    wanted = [(np.array([places[t] for t in q], dtype=np.int64), np.array(list(q.values()), dtype=np.int64)) for q in queries.values()]
    items = pa.array(list(queries), rows.schema.field("item").type)
    schema = StructType([asked.schema["item"], source.schema["id"], StructField("score", LongType())])
    return counted.mapInArrow(_searcher(items, wanted, weights, documents, total, best), schema)


def best_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
