"""Mixing sources to target weights by pivotal dependent rounding.

A source's target and its size fix how many copies each of its documents should
have on average, such as 1.4.  Whole copies are given outright; the fraction is
rounded so that the words taken add up.  Documents meet in pairs and move words
from one to the other until one of the two is whole; the other meets the next.
Each meeting draws the direction anew, the likelier the shorter its way, so that
every document keeps its share on average.  Every move keeps the source's words
in balance, so a source misses its target by less than one small document.

Pairs meet within groups of about ``GROUP`` documents.  What is left of each
group, one document at most, meets the rest of other groups one level up, until
one group per source is left.  A source of any size is thus spread over many
tasks.  Draws come from hashes, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantline.llm import tables
from tenantline.session import checkpoint_dir

GROUP = 64
MOST_COPIES = 3
_ROW = "struct<size:long,id:{0},p:double>"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """``source``, ``source_size``, ``rows`` and ``target`` for sources with weights taken in turn.

    ``sizes`` has ``source`` and ``size``.  Sources take ``weights`` over and
    over, by code point with null last.  Targets share all words by weight; none
    exceeds ``MOST_COPIES`` times its source, and what is above is shared anew
    among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    # Number the sources range by range, so that no task holds them all.
    ranged = totals.repartitionByRange(F.col("source").isNull(), "source") \
        .withColumn("range", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    earlier = counts.alias("a").join(F.broadcast(counts.alias("b")), F.col("b.range") < F.col("a.range"), "left") \
        .groupBy("a.range").agg(F.coalesce(F.sum("b.n"), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(F.col("before") + F.col("place"), F.lit(len(weights)))
    weighed = ranged.withColumn("place", within).join(F.broadcast(earlier), "range").select(
        "source", "source_size", "rows", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                      (turn + 1).cast("int")).alias("weight")).checkpoint(eager=True)
    cap = MOST_COPIES * F.col("source_size")
    everything = weighed.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while everything:
        above = cap <= F.lit(per_weight) * F.col("weight")
        state = weighed.agg(F.count_if(above).alias("full"), F.sum(F.when(above, cap)).alias("fixed"),
                            F.sum(F.when(~above, F.col("weight"))).alias("free")).first()
        if state["full"] == full or not state["free"]:
            break
        full, per_weight = state["full"], (everything - (state["fixed"] or 0)) / state["free"]
    return weighed.withColumn("target", F.least(cap.cast("double"), F.lit(per_weight) * F.col("weight"))).drop("weight")


def _draw(seed: int, *of: Column) -> Column:
    """A number from 0 to 1 that depends on nothing but the values given."""
    return F.pmod(F.xxhash64(*of, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def _settle(rows: Column, last: bool, kind: str, seed: int) -> Column:
    """Round one group, larger documents first.

    Gives ``whole``, the settled documents with ``up`` telling whether the
    fraction became a copy, and ``left``, the one still open.
    """
    row = _ROW.format(kind)
    nothing = F.struct(F.lit(None).cast(row).alias("open"), F.array().cast(f"array<struct<id:{kind},size:long,up:boolean>>").alias("whole"))

    def settled(x: Column, up: Column) -> Column:
        return F.array(F.struct(x["id"].alias("id"), x["size"].alias("size"), up.alias("up")))

    def opened(x: Column, p: Column) -> Column:
        return F.struct(x["size"].alias("size"), x["id"].alias("id"), p.alias("p"))

    def meet(acc: Column, x: Column) -> Column:
        a = acc["open"]
        ratio = x["size"] / a["size"]
        rise, fall = F.least(1 - a["p"], x["p"] * ratio), F.least(a["p"], (1 - x["p"]) * ratio)
        up = _draw(seed, a["id"], a["size"], x["id"], x["size"]) * (rise + fall) < fall
        first = F.when(up, 1 - a["p"] <= x["p"] * ratio).otherwise(a["p"] <= (1 - x["p"]) * ratio)  # a is whole
        rest = F.when(up, x["p"] - rise / ratio).otherwise(x["p"] + fall / ratio)
        moved = F.when(up, a["p"] + rise).otherwise(a["p"] - fall)
        return F.when(a.isNull(), F.struct(opened(x, x["p"]).alias("open"), acc["whole"].alias("whole"))) \
            .when(first, F.struct(opened(x, rest).alias("open"), F.concat(acc["whole"], settled(a, up)).alias("whole"))) \
            .otherwise(F.struct(opened(a, moved).alias("open"), F.concat(acc["whole"], settled(x, ~up)).alias("whole")))

    def finish(acc: Column) -> Column:
        a = acc["open"]
        if last:
            everything = F.when(a.isNull(), acc["whole"]).otherwise(
                F.concat(acc["whole"], settled(a, _draw(seed, a["id"], a["size"]) < a["p"])))
            return F.struct(everything.alias("whole"), F.lit(None).cast(row).alias("left"))
        return F.struct(acc["whole"].alias("whole"), a.alias("left"))

    return F.aggregate(F.sort_array(rows, asc=False), nothing, meet, finish)


def plan_copies(docs: DataFrame, weights: list[float], id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", seed: int = 0) -> DataFrame:
    """How often to take each document: one row per distinct (id, source, size).

    Columns: ``id``, ``source``, ``size`` (words), ``rows`` (input rows alike in
    these), ``source_size``, ``target``, ``copies`` (whole copies of each row)
    and ``extra`` (how many of the rows get one more).  Documents without words
    count nothing and get the whole copies of their source.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size")) \
        .groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    targets = source_targets(sized.select("source", (F.col("size") * F.col("rows")).alias("size")), weights) \
        .withColumnRenamed("source", "of").withColumnRenamed("rows", "members")
    mean = F.when(F.col("source_size") > 0, F.least(F.lit(float(MOST_COPIES)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    known = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of") \
        .withColumn("copies", F.floor(mean)) \
        .withColumn("share", (mean - F.col("copies")) * F.col("rows")) \
        .withColumn("sure", F.floor("share"))
    most = targets.agg(F.max("members")).first()[0] or 0
    kind = sized.schema["id"].dataType.simpleString()
    groups = F.ceil(F.col("members") / GROUP)
    open_ = known.where((F.col("size") > 0) & (F.col("share") > F.col("sure"))).select(
        "source", F.pmod(F.xxhash64("id", "size", F.lit(seed + 1)), groups).alias("group"),
        F.struct("size", "id", (F.col("share") - F.col("sure")).alias("p")).alias("row"))
    rounded, levels = None, 1
    while GROUP ** levels < most:
        levels += 1
    for level in range(levels):
        met = open_.groupBy("source", "group").agg(F.collect_list("row").alias("rows")) \
            .select("source", "group", _settle(F.col("rows"), level == levels - 1, kind, seed).alias("met")).checkpoint(eager=True)
        whole = met.select("source", F.explode("met.whole").alias("x")).where("x.up").select("source", "x.id", "x.size")
        rounded = whole if rounded is None else rounded.unionByName(whole)
        open_ = met.where("met.left is not null").select(
            "source", F.floor(F.col("group") / GROUP).alias("group"), F.col("met.left").alias("row"))
    # Add the rounded fractions by grouping: a join on the id would meet null ids.
    up = rounded.select("id", "source", "size", F.lit(1).cast("long").alias("more"))
    plan = known.select("id", "source", "size", F.struct("rows", "source_size", "target", "copies", "sure").alias("plan"))
    return plan.withColumn("more", F.lit(0).cast("long")).unionByName(up, allowMissingColumns=True) \
        .groupBy("id", "source", "size").agg(F.max("plan").alias("plan"), F.sum("more").alias("more")) \
        .select("id", "source", "size", "plan.rows", "plan.source_size", "plan.target", "plan.copies",
                (F.col("plan.sure") + F.col("more")).alias("extra"))


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document, with source weights of 1, 2 and 3 in turn."""
    plan = plan_copies(tables.read(spark, folder, "documents"), [1, 2, 3])
    rows = plan.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    copies = F.col("copies") + (F.col("row") <= F.col("extra")).cast("long")
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (copies * F.col("size")).alias("taken"), "source", copies.alias("copies"))
