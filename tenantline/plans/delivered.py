"""What reached the endpoint: delivered payloads as typed rows again, and requests by their delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantline.functions.jsonenc import json_options
from tenantline.operators.batching import BATCH_SIZE
from tenantline.operators.lookup import row_counts
from tenantline.plans.export import indexed_requests

KEY = "tenant_id"


def delivered_rows(batches: DataFrame, receipts: DataFrame, schema: T.StructType, key: str = KEY) -> DataFrame:
    """The distinct rows in the payloads of delivered batches, with the columns and types of ``schema``.

    Values are those that were encoded: exact decimals, microseconds, NaN, and null apart from
    empty.  A payload that is no JSON array of such rows fails the job, so no row is lost unnoticed.
    """
    reached = receipts.where("delivered").select(key, "batch_no")
    options = {**json_options(), "mode": "FAILFAST"}
    parsed = batches.join(reached, [key, "batch_no"], "left_semi").select(
        F.inline(F.from_json("payload", T.ArrayType(schema), options)))
    return parsed.distinct()


def request_delivery(requests: DataFrame, rows: DataFrame, receipts: DataFrame, key: str = KEY,
                     size: int = BATCH_SIZE) -> DataFrame:
    """Per lookup request, how many of its rows reached the endpoint.

    Columns: message_id, the key, requested_at, n_rows, batches, delivered_rows and ``outcome``:
    ``delivered``, ``partial``, ``undelivered``, or ``empty`` for a tenant without rows.

    A tenant's requests follow each other in its batches and each takes as many places as the tenant
    has rows, so the places of a request, and its share of every batch, follow from counts alone.
    """
    counts = row_counts(rows, key).select(key, F.col("n_rows").alias("c"))
    placed = indexed_requests(requests, key).join(counts, key, "left").select(
        "message_id", key, "requested_at", F.coalesce("c", F.lit(0)).alias("n_rows"), (F.col("j") * F.col("c")).alias("first"))
    last = F.col("first") + F.col("n_rows") - 1
    spans = placed.withColumns({"from": F.expr(f"first div {size}"), "to": F.floor(last / size)})
    # Batches are delivered as a rule, so only the lost ones meet the requests.
    lost = receipts.where("not delivered").select(key, "batch_no")
    touched = spans.where("n_rows > 0").select(key, "message_id", "first", last.alias("last"), F.explode(F.sequence("from", "to")).alias("batch_no"))
    inside = F.least("last", (F.col("batch_no") + 1) * size - 1) - F.greatest("first", F.col("batch_no") * size) + 1
    missing = touched.join(lost, [key, "batch_no"]).groupBy("message_id").agg(F.sum(inside).alias("missing"))
    told = spans.join(missing, "message_id", "left").withColumn("delivered_rows", F.col("n_rows") - F.coalesce("missing", F.lit(0)))
    outcome = F.when(F.col("n_rows") == 0, "empty").when(F.col("delivered_rows") == F.col("n_rows"), "delivered") \
        .when(F.col("delivered_rows") == 0, "undelivered").otherwise("partial")
    return told.select("message_id", key, "requested_at", "n_rows", F.coalesce(F.col("to") - F.col("from") + 1, F.lit(0)).alias("batches"),
                       "delivered_rows", outcome.alias("outcome"))
