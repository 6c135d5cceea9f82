"""Joining each row to the nearest later event of its key, by one sorted pass.

An equi-join on the key would pair every row with all events of its key before all but one
are dropped.  Here rows and events are sorted together instead, latest first, in ranges of
``(key, time)``, and the last event seen is handed down to the rows below it.  A key with very many
rows spreads over as many ranges as it needs; only the last event of each range has to be
carried into the next ones, at most two rows per range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantline.session import checkpoint_dir


def _hand_down(batches):
    """Give each row of a sorted partition the last event of its key above it, if there is one."""
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    last_key = last_event = None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys, events = batch.column("key"), batch.column("event")
        if last_event is None:
            last_event = events.slice(0, 0)
        same = np.r_[keys[0].as_py() == last_key, pc.equal(keys.slice(1), keys.slice(0, n - 1)).to_numpy(zero_copy_only=False)].astype(bool)
        place = np.arange(n)
        start = np.maximum.accumulate(np.where(same, 0, place))
        seen = np.maximum.accumulate(np.where(events.is_valid().to_numpy(zero_copy_only=False), place, -1))
        # The rows that continue the key of the batch before may take its last event.
        before = same[0] & (start == 0) & (seen < 0) & (len(last_event) > 0)
        source = np.where(before, n, seen)
        found = pa.concat_arrays([events, last_event]).take(pa.array(source, mask=~before & (seen < start)))
        last_key, last_event = keys[n - 1].as_py(), found.slice(n - 1, 1)
        if not last_event[0].is_valid:
            last_event = last_event.slice(0, 0)
        yield pa.RecordBatch.from_arrays([keys, batch.column("time"), found, batch.column("row"), pa.array(np.full(n, pid), pa.int32())],
                                         ["key", "time", "event", "row", "pid"])


def next_event(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str,
               partitions: int | None = None) -> DataFrame:
    """``rows`` with ``event``: the first of ``events`` of the same ``key`` at or after the row's time.

    ``event`` holds the columns of ``events``; it is null for rows without a later event.  Events of one
    key should differ in time; of tied ones any may be taken.  Rows and events without a key or time
    are left out.
    """
    checkpoint_dir(rows.sparkSession)
    event = T.StructType(events.schema.fields)
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    both = rows.select(F.col(key).alias("key"), F.col(row_time).alias("time"), F.lit(None).cast(event).alias("event"), row.alias("row")) \
        .unionByName(events.select(F.col(key).alias("key"), F.col(event_time).alias("time"), F.struct(
            *[F.col(f"`{c}`") for c in events.columns]).alias("event"), F.lit(None).cast(rows.schema).alias("row"))) \
        .where("key is not null and time is not null").withColumn("tag", F.monotonically_increasing_id())
    # On a tie the event stands above the rows, which are to get it.
    order = [F.col("key"), F.desc("time"), F.col("row").isNotNull(), F.col("tag")]
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = both.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("tag")
    passed = ranged.mapInArrow(_hand_down, T.StructType([*ranged.schema.fields, T.StructField("pid", T.IntegerType())])) \
        .checkpoint(eager=True)
    # Keys that reach over several ranges: the last event of the ranges above.
    parts = passed.groupBy("key", "pid").agg(F.min_by("event", F.when(F.col("event").isNotNull(), F.col("time"))).alias("event"))
    several = parts.groupBy("key").agg(F.count(F.lit(1)).alias("ranges")).where("ranges > 1").select("key")
    above = Window.partitionBy("key").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.join(several, "key", "left_semi").select("key", "pid", F.last("event", ignorenulls=True).over(above).alias("carried"))
    # No more than one such key begins and one ends in each range, so this has at most 2 * n rows.
    return passed.where("row is not null").join(F.broadcast(carried), ["key", "pid"], "left").select(
        "row.*", F.coalesce("event", "carried").alias("event"))
