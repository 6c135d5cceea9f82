"""Batches that close at ``size`` rows or ``flush_ms`` after their first row arrived.

Every row of a request arrives with the request, so inside one request only
the size limit can cut; a time cut can only fall at a request boundary.  The
cut points are therefore found from the requests alone: per tenant, walk the
requests in arrival order keeping the open batch (number, first arrival, fill).
The walk is sequential per tenant but runs over requests, not rows, and passes
through each sorted partition once.  Each request then gets three numbers, and every
exported row's batch follows arithmetically from its position ``r`` in the
request:

* the first ``k`` rows fill the open batch ``cont_batch`` from ``cont_fill``;
* row ``r >= k`` goes to batch ``next_batch + (r - k) div size``.

So no row is ever collected per tenant; payload groups hold at most ``size``
rows.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenantline.functions.jsonenc import ordered_json_array
from tenantline.plans.export import numbered_rows, numbered_table, requested_rows
from tenantline.session import materialize

KEY = "tenant_id"

_WALK_IN = ["tenant_id", "message_id", "arrival_us", "c", "batch_no", "first_us", "fill"]
_CUTS = ["message_id", "k", "cont_batch", "cont_fill", "next_batch"]
_WALKED = pa.schema([("tenant_id", pa.string()), ("message_id", pa.string())] + [
    (name, pa.int64()) for name in [*_CUTS[1:], "end_batch", "end_first", "end_fill"]])


NO_BATCH = (-1, None, 0)


def place_request(arrival: int, c: int, state: tuple, size: int, flush_us: int):
    """Put one request of ``c`` rows behind a tenant's open batch; return (cut points, state after it).

    The state is ``(batch_no, first_us, fill)`` of the tenant's last batch
    (``fill == 0``: none open).  The cut points are k, cont_batch, cont_fill and next_batch.
    """
    batch_no, first, fill = state
    if fill > 0 and arrival - first >= flush_us:
        fill = 0  # time cut just before this request's first row
    if fill == 0 or fill >= size:
        k, cont_batch, cont_fill = 0, -1, 0
    else:
        k = min(c, size - fill)
        cont_batch, cont_fill = batch_no, fill
        fill += k
    next_batch = batch_no + 1
    if c > k:
        full, part = divmod(c - k, size)
        batch_no = batch_no + full + (1 if part else 0)
        first, fill = arrival, part if part else size
    return (k, cont_batch, cont_fill, next_batch), (batch_no, first, fill)


def plan_cuts(requests: pd.DataFrame, size: int, flush_us: int) -> pd.DataFrame:
    """Cut points of one tenant's requests, whose columns are tenant_id, message_id, arrival_us and c (rows per request).

    Returns one row per request with k, cont_batch, cont_fill and next_batch.
    """
    ordered = pa.Table.from_pandas(requests.sort_values(["arrival_us", "message_id"])[_WALK_IN[:4]], preserve_index=False)
    for name in _WALK_IN[4:]:
        ordered = ordered.append_column(name, pa.nulls(len(ordered), pa.int64()))
    walked = pa.Table.from_batches(walk_tenants(size, flush_us)(ordered.to_batches()), _WALKED)
    return walked.filter(pc.is_valid(walked["message_id"])).select(["tenant_id", *_CUTS]).to_pandas()


def walk_tenants(size: int, flush_us: int):
    """Arrow function that walks the requests of many tenants, one after the other.

    Rows come sorted by tenant, then arrival and message id.  A row without message id holds the
    tenant's state so far and comes first.  Returns a row per request with its cut points and a row
    without message id per tenant with its state at the end.
    """

    def run(batches):
        tenant, state = None, NO_BATCH
        for batch in batches:
            out = []
            for name, msg, arrival, c, *before in zip(*(column.to_pylist() for column in batch.columns)):
                if name != tenant:
                    if tenant is not None:
                        out.append((tenant, None, 0, -1, 0, -1, *state))
                    tenant, state = name, NO_BATCH
                if msg is None:
                    state = tuple(before)
                else:
                    cuts, state = place_request(arrival, c, state, size, flush_us)
                    out.append((name, msg, *cuts, None, None, None))
            if out:
                yield pa.record_batch(list(map(list, zip(*out))), schema=_WALKED)
        if tenant is not None:
            yield pa.record_batch([[v] for v in (tenant, None, 0, -1, 0, -1, *state)], schema=_WALKED)

    return run


def walked_requests(reqs: DataFrame, state: DataFrame | None, key: str, size: int, flush_us: int) -> DataFrame:
    """Cut points of every request and the end state of every tenant (see :func:`walk_tenants`).

    A tenant's requests are read in order from one sorted partition, so neither their number nor
    the number of tenants is bounded by a task's memory.
    """
    walk_in = reqs.select(F.col(key).alias("tenant_id"), "message_id", F.unix_micros("requested_at").alias("arrival_us"), "c",
                          *[F.lit(None).cast("long").alias(c) for c in _WALK_IN[4:]])
    if state is not None:
        walk_in = walk_in.unionByName(state.select(F.col(key).alias("tenant_id"), *_WALK_IN[4:]), allowMissingColumns=True)
    ordered = walk_in.repartition("tenant_id").sortWithinPartitions(
        "tenant_id", F.col("message_id").isNotNull(), "arrival_us", "message_id")
    return ordered.mapInArrow(walk_tenants(size, flush_us), from_arrow_schema(_WALKED)).withColumnRenamed("tenant_id", key)


def place_rows(reqs: DataFrame, plan: DataFrame, numbered: DataFrame, key: str,
               size: int) -> DataFrame:
    """``(key, batch_no, pos, requested_at, json)``: every exported row in its batch."""
    planned = reqs.join(plan, [key, "message_id"]).join(numbered, key)
    in_cont = F.col("r") < F.col("k")
    batch_no = F.when(in_cont, F.col("cont_batch")).otherwise(
        F.col("next_batch") + F.floor((F.col("r") - F.col("k")) / size))
    pos = F.when(in_cont, F.col("cont_fill") + F.col("r")).otherwise(
        (F.col("r") - F.col("k")) % size)
    return planned.select(key, batch_no.cast("bigint").alias("batch_no"),
                          pos.cast("bigint").alias("pos"), "requested_at", "json")


def assemble(placed: DataFrame, key: str) -> DataFrame:
    """One row per batch with its size, first arrival and JSON array payload."""
    return placed.groupBy(key, "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.min("requested_at").alias("first_arrival"),
        ordered_json_array(F.struct("pos", "json")).alias("payload"))


def batch_by_size_or_time(requests: DataFrame, rows: DataFrame, key: str = KEY,
                          size: int = 100, flush_ms: int = 1000) -> DataFrame:
    """``(tenant_id, batch_no, n_rows, first_arrival, payload)`` of the export's rows.

    Rows and their order are the export's; each row arrives with its request
    (``requested_at``).
    """
    requests = materialize(requests)
    wanted = requested_rows(rows.where(F.col(key).isNotNull()), requests, key)
    counted = wanted.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    reqs = requests.select("message_id", key, "requested_at").join(counted, key, "inner")
    plan = walked_requests(reqs, None, key, size, flush_ms * 1000).where("message_id is not null").select(key, *_CUTS)
    numbered = numbered_rows(wanted, key)
    return assemble(place_rows(reqs, plan, numbered, key, size), key)


# ---- the continuous form ---------------------------------------------------------

STATE_SCHEMA = "tenant_id string, batch_no long, first_us long, fill long, watermark_us long"
BUFFER_SCHEMA = "tenant_id string, batch_no bigint, pos bigint, requested_at timestamp, json string"
OUT_SCHEMA = "tenant_id string, batch_no bigint, n_rows int, first_arrival timestamp, payload string"

def _latest(spark, path: str, before: int, schema: str) -> DataFrame:
    """The folder of the last trigger before ``before`` (empty if none)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and int(name[6:]) < before:
            ids.append(int(name[6:]))
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={max(ids):012d}")


def batch_by_size_or_time_stream(spark, landing_dir: str, rows: DataFrame, out_dir: str,
                                 checkpoint: str, size: int = 100, flush_ms: int = 1000,
                                 max_files: int | None = None, available_now: bool = False,
                                 interval: str = "1 second", key: str = KEY):
    """Size-or-time batches over a stream of landed queue messages.

    A trigger takes every new file, or at most ``max_files``, and continues every tenant's open batch from the state table of
    the previous trigger (``state``: batch number, first arrival, fill;
    ``buffer``: the open batches' rows).  A batch is written to ``batches``
    once it is full, once a later batch of its tenant exists, or once an
    arrival 1 s past its first row has been seen; otherwise its rows stay
    buffered.  The table is a fixed snapshot, numbered and encoded once when
    the stream starts.  State and outputs are written per batch id, so a
    replayed trigger rewrites the same folders.  :func:`flush_open` emits what is still
    buffered (the timers firing) when the stream is stopped.
    """
    from tenantline.operators import intake
    from tenantline.sources.tables import MESSAGE_SCHEMA
    from tenantline.streaming.flows import _files, _read_all, _trigger, _write_batch

    stream = _files(spark, MESSAGE_SCHEMA, max_files).parquet(landing_dir)
    flush_us = flush_ms * 1000
    answered_dir, state_dir = f"{out_dir}/answered", f"{out_dir}/state"
    buffer_dir, batches_dir = f"{out_dir}/buffer", f"{out_dir}/batches"

    numbered_all, counts_all = numbered_table(rows, key)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id:012d}"
        seen = _read_all(spark, answered_dir, "message_id string").where(
            ~F.input_file_name().contains(tag))
        fresh = batch.join(seen, "message_id", "left_anti")
        _write_batch(intake.first_copies(fresh).select("message_id"), answered_dir, batch_id)
        requests = intake.lookup_requests(fresh)
        reqs = materialize(requests.select("message_id", key, "requested_at").join(
            counts_all, key, "inner"))
        state = _latest(spark, state_dir, batch_id, STATE_SCHEMA)
        prev_mark = state.agg(F.max("watermark_us")).first()[0]
        walked = materialize(walked_requests(reqs, state, key, size, flush_us))
        plan = walked.where(F.col("message_id").isNotNull()).select(key, *_CUTS)
        ends = walked.where(F.col("message_id").isNull()).select(
            key, F.col("end_batch").alias("batch_no"), F.col("end_first").alias("first_us"),
            F.col("end_fill").alias("fill"))
        mark = reqs.agg(F.max(F.unix_micros("requested_at"))).first()[0]
        mark = max(x for x in (mark, prev_mark, -(2**62)) if x is not None)
        placed = place_rows(reqs, plan, numbered_all, key, size)
        pool = placed.unionByName(_latest(spark, buffer_dir, batch_id, BUFFER_SCHEMA))
        # Only a tenant's last batch can be open, and its fill and first arrival are those of the walk.
        last = ends.select(key, F.col("batch_no").alias("_end"), ((F.col("fill") >= size) | (
            F.col("first_us") + F.lit(flush_us) <= F.lit(mark))).alias("_full"))
        flagged = materialize(pool.join(last, key).withColumn("_closed", (F.col("batch_no") < F.col("_end")) | F.col("_full"))
                              .drop("_end", "_full"))
        _write_batch(assemble(flagged.where("_closed").drop("_closed"), key), batches_dir,
                     batch_id)
        _write_batch(flagged.where(~F.col("_closed")).drop("_closed"), buffer_dir, batch_id)
        _write_batch(ends.withColumn("watermark_us", F.lit(mark)), state_dir, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def flush_open(spark, out_dir: str, key: str = KEY) -> DataFrame:
    """Emit the still-buffered open batches (as their timers would) and return all batches."""
    buffered = _latest(spark, f"{out_dir}/buffer", 2**62, BUFFER_SCHEMA)
    assemble(buffered, key).write.mode("overwrite").parquet(f"{out_dir}/batches/flushed")
    return spark.read.schema(OUT_SCHEMA).option("recursiveFileLookup", "true").parquet(
        f"{out_dir}/batches")
