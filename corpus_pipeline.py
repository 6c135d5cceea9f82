"""From raw documents to a training mix, in five stages.

Each stage is a function of ``(spark, docs, folder)`` over the table the stage
before it wrote, and returns the columns of that table.  The last adds
``copies``, how often the mix takes a document.  ``run`` writes every stage as
Parquet under the shared checkpoint folder, so that a lost executor or a failed
stage costs no earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantline.llm import bloom, contamination, language, mixing, neardup, pii, tables
from tenantline.session import checkpoint_dir

#: Shorter pieces than this mean that no known language explains the text.
LEAST_PIECE = 1.5
SOURCE_WEIGHTS = [1, 2, 3]


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside everything else, as the operators take it."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"), "text")


def _unpacked(rows: DataFrame, docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """The columns of ``docs`` again, with the text given and its length."""
    held = rows.withColumn("text", text) if isinstance(text, Column) else rows
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return held.select(*[own[c].alias(c) if c in own else F.col(f"rest.`{c}`") for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts that no learned language explains."""
    model = language.fit(docs)
    found = language.identify(_packed(docs), model, id_col="rest", keep_text=True)
    return _unpacked(found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("piece_length") >= LEAST_PIECE)), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id."""
    # The whole row travels as one column, so that its names can't clash with those added here.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(F.struct("doc_id", F.xxhash64(row).alias("content")).alias("key"), "text", row.alias("row"))
    judged = neardup.near_duplicates(keyed.select("key", "text"), id_col="key")
    # Documents to drop, and rows that repeat in full, of which one stays.
    doubtful = judged.groupBy("key").agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("rows")) \
        .where("not kept or rows > 1").checkpoint(eager=True)
    dropped = doubtful.where("not kept").select(F.xxhash64("key").alias("dropped"))
    rows = bloom.marked(keyed.select(F.xxhash64("key").alias("key"), "row"), F.col("key"), doubtful, F.xxhash64("key"),
                        doubtful.count(), "doubtful")
    sure = rows.where("not doubtful")
    left = rows.where("doubtful").join(dropped, F.col("key") == F.col("dropped"), "left_anti").dropDuplicates(["key"])
    return sure.unionByName(left).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts; a text with nothing else goes."""
    found = contamination.find_passages(_packed(docs), tables.read(spark, folder, "benchmark"), id_col="rest", keep_text=True)
    clean = found.where((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words")))
    return _unpacked(clean, docs, contamination.without_spans(F.col("text"), F.col("spans")))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark such as ``<email>`` in place of every identifier."""
    found = pii.find_identifiers(_packed(docs), id_col="rest", keep_text=True)
    return _unpacked(found, docs, pii.masked(F.col("text"), F.col("spans")))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of their ``copies``; an earlier column of that name goes."""
    plan = mixing.plan_copies(docs, SOURCE_WEIGHTS).select(F.xxhash64("id", "source", "size").alias("key"), "copies", "rows", "extra")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "copies"]
    sized = docs.select(F.xxhash64("doc_id", "source", mixing.word_count(F.col("text"))).alias("key"), F.struct(*kept).alias("row"))
    once = plan.where("rows = 1").select("key", (F.col("copies") + F.col("extra")).alias("copies")).where("copies > 0")
    # Rows alike in id, source and size: the first ones by text get what is over.
    alike = plan.where("rows > 1")
    turn = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("row.text")))
    several = sized.join(alike, "key").select("row", (F.col("copies") + (turn <= F.col("extra")).cast("long")).alias("copies")) \
        .where("copies > 0")
    return sized.join(once, "key").select("row", "copies").unionByName(several).select("row.*", "copies")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one wrote."""
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
