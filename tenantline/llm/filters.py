"""How text filters interact: what each removes, in every order they could be applied.

The documents are read as a stream of micro-batches, so the audit goes on from where it
stopped when files are added.  Four filters look at a text alone.  The fifth, copies, depends
on all other texts: a document fails it if one with a smaller id has the same text.

Keyed state remembers the smallest id of each text.  When a smaller one arrives, the document
counted as the original so far becomes a copy: its earlier mask is taken back from its part's
counters and a new one is added.  What is kept of a text is its hash, never the text.

The counters say how many documents of a part fail which filters.  That is enough to work out
any order of the filters without looking at a document again.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import tables
from tenantline.session import checkpoint_dir

#: The filters in the order of their bits in a mask.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: State is kept in buckets of about so many texts, each read and written as one value.
BUCKET_TEXTS = 10_000
#: A document without an id ranks after all others.
LAST_ID = 2**63 - 1

_COUNTER = ["part", "mask", "good", "toxic"]
_ENTRY = ["h1", "h2", "id", *_COUNTER]
_CHANGES = "part string, mask int, good boolean, toxic boolean, n long"
_INNER = "bucket long, h1 long, h2 long, id long, part string, mask int, good boolean, toxic boolean, n long"


def text_mask(text: Column, words: Column) -> Column:
    """The bits of the filters that a text fails on its own.

    A: under 100 words.  B: under 80 distinct words per 100.  C: over 10 capitals per 100
    characters.  D: any of ``#$%&*|``.
    """
    fails = [F.size(words) < 100,
             100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
             100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
             text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0)).cast("int")


def _counted(docs: DataFrame, labels: DataFrame, buckets: int) -> DataFrame:
    """Per document: hashes of its text, its id, part, mask and labels."""
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("of")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    split = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "").alias("words"))
    rows = split.select("id", "part", text_mask(F.col("text"), F.col("words")).alias("mask"),
                        F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    return rows.join(known, F.col("id") == F.col("of"), "left").select(
        F.pmod("h1", F.lit(buckets)).alias("bucket"), "h1", "h2", F.coalesce("id", F.lit(LAST_ID)).alias("id"), "part", "mask",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), F.lit(1).cast("long").alias("n"))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count copies where they are read, so that a text with very many of them fills no bucket.

    Within a batch only the smallest id of a text can be its original.  The others are copies
    whatever comes later; they lose their hash and are merely counted.
    """
    for batch in batches:
        rows = batch.to_pandas()
        copies = rows["id"] > rows.groupby(["h1", "h2"])["id"].transform("min")
        rows.loc[copies, "mask"] |= COPY
        rows.loc[copies, ["h1", "h2", "id"]] = 0
        # Any bucket can add these up; they go to those of the batch's other rows.
        rows.loc[copies, "bucket"] = rows["bucket"].iloc[0] if len(rows) else 0
        yield pa.RecordBatch.from_pandas(rows.groupby(["bucket", *_ENTRY], as_index=False)["n"].sum(), schema=batch.schema,
                                         preserve_index=False)


def _pack(rows: pd.DataFrame) -> bytes:
    batch = pa.RecordBatch.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _update(_key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters by the new documents of one bucket."""
    new = pd.concat(list(frames), ignore_index=True)[[*_ENTRY, "n"]]
    counted = new["mask"] >= COPY
    originals = new[~counted].assign(old=False)
    if state.exists:
        held = pa.ipc.open_stream(state.get[0]).read_pandas()
        originals = pd.concat([held.assign(old=True), originals], ignore_index=True)
    beaten = originals["id"] > originals.groupby(["h1", "h2"])["id"].transform("min")
    copies = originals[beaten]
    changes = pd.concat([
        new[counted],
        originals[~originals["old"] & ~beaten],  # originals, as far as known
        copies.assign(mask=copies["mask"] | COPY),
        copies[copies["old"]].assign(n=-copies["n"]),  # counted as originals before
    ])
    if len(originals):
        state.update((_pack(originals[~beaten].groupby(_ENTRY, as_index=False)["n"].sum()),))
    yield changes.groupby(_COUNTER, as_index=False)["n"].sum()


def follow(docs: DataFrame, labels: DataFrame, target: str, buckets: int) -> DataFrame:
    """Bring the counters under ``target`` up to date with the stream ``docs`` and return them.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``, of which the highest counts if an id repeats.  A null text counts as empty, a null
    ``lang`` as the part ``""``.  Rows alike in id and text are no copies of each other.  Called
    again with the same ``target`` and ``buckets``, only new files are read.
    """
    spark = docs.sparkSession
    rows = _counted(docs, labels, buckets).mapInArrow(_combine, _INNER)
    changes = rows.groupBy("bucket").applyInPandasWithState(
        _update, _CHANGES, "texts binary", "update", "NoTimeout")
    # Without input the stream writes nothing; this leaves an empty table to read.
    spark.createDataFrame([], _CHANGES).write.mode("overwrite").parquet(f"{target}/changes/batch=-1")

    def write(batch: DataFrame, number: int) -> None:
        # A repeated micro-batch writes the same folder again.
        batch.groupBy(*_COUNTER).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{target}/changes/batch={number}")

    changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{target}/progress") \
        .trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(_CHANGES).parquet(f"{target}/changes").groupBy(*_COUNTER).agg(F.sum("n").alias("n")).where("n != 0")


def compare_orders(counters: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``kept``: documents left after the step.  ``removed``: taken out here.  ``redundant``: fail the
    filter but were gone before.  ``unique_fails``: fail this filter alone.  ``good_lost`` and
    ``toxic_lost``: removed here with that label.  ``shapley``: removed by the filter over all orders.
    """
    steps = []
    for order in map("".join, itertools.permutations(FILTERS)):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            steps.append(F.struct(F.lit(order).alias("filter_order"), F.lit(step).alias("step"), F.lit(bit).alias("bit"),
                                  F.lit(before).alias("before")))
            before |= bit
    rows = counters.select("*", F.explode(F.array(*steps)).alias("at")).select(*counters.columns, "at.*")
    fails, gone = F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0

    def count(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    found = rows.groupBy("part", "filter_order", "step", "bit").agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"), count(fails & gone).alias("redundant"),
        count(F.col("mask") == F.col("bit")).alias("unique_fails"), count(fails & ~gone & F.col("good")).alias("good_lost"),
        count(fails & ~gone & F.col("toxic")).alias("toxic_lost"))
    return found.withColumn("shapley", F.expr("sum(removed) over (partition by part, bit)")).drop("bit")


def filter_audit_job(spark: SparkSession, folder: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
    """All orders of the five filters over ``documents``, in micro-batches of at most ``bytes_per_batch``."""
    docs = tables.read(spark, folder, "documents")
    buckets = max(1, math.ceil(docs.count() / BUCKET_TEXTS))
    # A stream takes a single file only by a pattern; this one matches the table alone, file or folder.
    stream = spark.readStream.schema(docs.schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(f"{folder}/{{documents}}.parquet")
    target = f"{checkpoint_dir(spark)}/filters-{uuid.uuid4().hex}"
    return compare_orders(follow(stream, tables.read(spark, folder, "labels"), target, buckets))
