"""Which version of each record was valid when, from an append-only table.

A version counts from the moment it landed, unless a newer one was there before it.  Telling
this needs the highest version landed so far, for every record and moment.  A window per record
would put all versions of one record into one task, so moments are ranged by ``(record, time)``
instead: each range keeps its own running maximum, and what earlier and later ranges of the
same record say is carried into it as one row per record and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantline.functions.jsonenc import value_json
from tenantline.session import checkpoint_dir


def _valid_moments(rows: DataFrame, key: str, landed: str, version: str, partitions: int | None) -> DataFrame:
    """``(record, at, top, until)``: when a record's valid version ``top`` landed and was replaced."""
    checkpoint_dir(rows.sparkSession)
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moments = rows.groupBy(F.col(key).alias("record"), F.col(landed).alias("at")).agg(F.max(version).alias("newest"))
    ranged = moments.repartitionByRange(n, "record", "at").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)

    # Only records that reach over several ranges are carried, so these tables have at most 2 * n rows.
    parts = ranged.groupBy("record", "part").agg(F.max("newest").alias("newest"))
    several = parts.groupBy("record").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1").select("record")
    of_record = Window.partitionBy("record").orderBy("part")
    before = parts.join(several, "record", "left_semi").select("record", "part", F.max("newest").over(
        of_record.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    within = Window.partitionBy("record", "part").orderBy("at")
    so_far = F.max("newest").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    valid = ranged.withColumn("top", so_far).join(F.broadcast(before), ["record", "part"], "left") \
        .withColumn("top", F.greatest("top", "before")).where("newest <=> top").drop("newest", "before").checkpoint(eager=True)

    firsts = valid.groupBy("record", "part").agg(F.min("at").alias("at")).join(several, "record", "left_semi")
    after = firsts.select("record", "part", F.lead("at").over(of_record).alias("after"))
    return valid.withColumn("until", F.lead("at").over(within)).join(F.broadcast(after), ["record", "part"], "left").select(
        "record", "at", "top", F.coalesce("until", "after").alias("until"))


def record_history(rows: DataFrame, key: str = "id", landed: str = "ingested_at", version: str = "version",
                   partitions: int | None = None) -> DataFrame:
    """Every row that was ever valid, with ``valid_to``, the moment another replaced it.

    At any moment a record's valid row is the one with the highest version landed by then (null is
    lowest), of equal versions the latest.  A row is valid from the moment it landed;
    ``valid_to`` is null while it still is.  Old versions that land late were never valid and are
    left out.  Exact copies count once; different rows alike in record, version and time are all valid.
    """
    moments = _valid_moments(rows, key, landed, version, partitions)
    match = (F.col(key) == F.col("record")) & (F.col(landed) == F.col("at")) & F.col(version).eqNullSafe(F.col("top"))
    return rows.join(moments, match).select(*[rows[c] for c in rows.columns], F.col("until").alias("valid_to")).distinct()


def record_changes(history: DataFrame, key: str = "id", landed: str = "ingested_at", version: str = "version") -> DataFrame:
    """One row per field that a new version of a record changed, with both values as JSON text.

    ``history`` is the result of :func:`record_history`.  Of rows valid together one stands for
    all.  A record's first version changes nothing.  Nulls equal each other, as NaNs do.
    """
    fields = [c for c in history.columns if c not in (key, landed, version, "valid_to")]
    # One row per record and moment; each meets the one it replaced at the moment it landed.
    row = F.struct(*[F.col(f"`{c}`") for c in history.columns])
    one = history.groupBy(F.col(key).alias("record"), F.col(landed).alias("at")).agg(F.min_by(row, F.xxhash64(row)).alias("new"))
    old = one.select(F.col("record").alias("_record"), F.col("new.valid_to").alias("_at"), F.col("new").alias("old"))
    steps = one.join(old, (F.col("record") == F.col("_record")) & (F.col("at") == F.col("_at")))

    def change(field: str):
        before, after = F.col("old")[field], F.col("new")[field]
        return F.when(~before.eqNullSafe(after), F.struct(
            F.lit(field).alias("field"), value_json(before).alias("old_value"), value_json(after).alias("new_value")))

    changed = F.filter(F.array(*[change(c) for c in fields]), lambda x: x.isNotNull())
    return steps.select(F.col("record").alias(key), F.col("at").alias("changed_at"), F.col("new")[version].alias(version),
                        F.explode(changed).alias("x")).select(key, "changed_at", "x.field", version, "x.old_value", "x.new_value")
