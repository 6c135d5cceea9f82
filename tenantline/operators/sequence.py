"""Exact row positions within a key, without putting a key in one task.

Batching needs each row's exact position in its tenant's ordered sequence.
``row_number()`` over ``Window.partitionBy(tenant)`` would do it, but it sends
every row of a tenant to one task, and one tenant may own a third of the
table.  :func:`number_within` instead:

1. range-partitions the rows on ``(key, order..., row tag)``, so a hot key is
   split across many partitions in sort order (the row tag breaks ties, so
   even a block of identical copies is split);
2. numbers rows per key inside each partition in one Arrow pass;
3. checkpoints that result to the shared checkpoint folder, so partition ids
   and local numbers stay fixed if a later stage is recomputed;
4. adds, for keys that span partitions, the row counts of the key's earlier
   partitions.  Only keys crossing a partition boundary need that, so the
   offsets table holds at most ``2 * partitions`` rows and is broadcast with a
   proven size bound.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantline.session import checkpoint_dir

_TAG = "_tl_tag"
_PID = "_tl_pid"
_LOCAL = "_tl_local"
_N = "_tl_n"
_OFF = "_tl_off"


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``cols`` with nulls matching nulls; the right side's copies are dropped."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_tl_r_{c}")
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_tl_r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*[f"_tl_r_{c}" for c in cols])


def _local_numbers(keys: list[str]):
    """Arrow function numbering rows per run of equal keys in a sorted partition."""

    def run(batches):
        import numpy as np
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        prev = None  # key tuple of the last row seen
        carried = -1  # position of that row within its key in this partition
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                local = np.zeros(0, dtype=np.int64)
            else:
                kdf = pa.Table.from_batches([batch.select(keys)]).to_pandas()
                shifted = kdf.shift(1)
                same = ((kdf == shifted) | (kdf.isna() & shifted.isna())).all(axis=1).to_numpy()
                first = tuple(kdf.iloc[0])
                same[0] = prev is not None and first == prev
                idx = np.arange(n, dtype=np.int64)
                run_start = np.maximum.accumulate(np.where(same, 0, idx))
                local = idx - run_start
                if same[0]:
                    starts = np.flatnonzero(~same)
                    end = int(starts[0]) if len(starts) else n
                    local[:end] += carried + 1
                prev = tuple(kdf.iloc[-1])
                carried = int(local[-1])
            yield batch.append_column(_PID, pa.array(np.full(n, pid, dtype=np.int32))).append_column(
                _LOCAL, pa.array(local))

    return run


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  out: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its key, in ``order``.

    ``order`` holds sort expressions (with their null placement).  Rows tied
    on every order column get consecutive positions in an unspecified order.
    Null keys form their own group.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = list(keys)
    if not keys:
        # One sequence over the whole frame: a constant key keeps the same plan.
        ranked = number_within(df.withColumn("_tl_all", F.lit(0)), ["_tl_all"], order, out,
                               partitions)
        return ranked.drop("_tl_all")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn(_TAG, F.monotonically_increasing_id())
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order) + [F.col(_TAG)]
    ranged = tagged.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    schema = T.StructType(ranged.schema.fields + [
        T.StructField(_PID, T.IntegerType(), False),
        T.StructField(_LOCAL, T.LongType(), False),
    ])
    numbered = ranged.mapInArrow(_local_numbers(keys), schema).checkpoint(eager=True)

    counts = numbered.groupBy(_PID, *keys).agg(F.count(F.lit(1)).alias(_N))
    spanning = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tl_parts")).where(
        F.col("_tl_parts") > 1)
    span = null_safe_join(counts, spanning, keys, "left_semi")
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = span.select(_PID, *keys, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))
    # At most one spanning key starts and one ends in each partition, and keys
    # entirely inside a partition are absent: offsets has <= 2 * n rows.
    joined = null_safe_join(numbered, F.broadcast(offsets), [_PID, *keys], "left")
    pos = (F.col(_LOCAL) + F.coalesce(F.col(_OFF), F.lit(0))).alias(out)
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], pos)
