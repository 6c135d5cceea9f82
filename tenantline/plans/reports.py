"""Operational reports over the queue, the export and its delivery.

Each report is an aggregate over tables the export already produces or
reads; none of them revisits rows per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantline.operators import intake
from tenantline.operators.lookup import row_counts
from tenantline.operators.rows import utc_day

KEY = "tenant_id"


def request_outcomes(messages: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """Every distinct message once: ``answered``, ``miss`` or ``rejected``.

    Columns: message_id, outcome, reason, n_rows, copies.  ``n_rows`` is the
    number of tenant rows the export sends for the message.
    """
    msgs = intake.classified(messages)
    lookups = intake.lookup_requests(messages).select("message_id", F.col(key).alias("_tl_tenant"))
    counts = row_counts(rows, key).withColumnRenamed(key, "_tl_tenant")
    answered = lookups.join(counts, "_tl_tenant", "left").select(
        "message_id", F.coalesce(F.col("n_rows"), F.lit(0)).alias("_tl_n"))
    joined = msgs.join(answered, "message_id", "left")
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.col("_tl_n") > 0, F.lit("answered"))
               .otherwise(F.lit("miss")))
    return joined.select(
        "message_id", outcome.alias("outcome"), "reason",
        F.when(F.col("reason").isNull(), F.col("_tl_n")).otherwise(F.lit(0)).cast("bigint")
        .alias("n_rows"),
        F.col("copies").cast("bigint").alias("copies"),
        F.col("received_at").alias("_tl_arrival"))


def export_volume_daily(messages: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """Per UTC day of first receipt: messages, answered, misses, rejected, rows."""
    outcomes = request_outcomes(messages, rows, key)
    return outcomes.groupBy(utc_day("_tl_arrival").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("outcome") == "answered", 1)).alias("answered"),
        F.count(F.when(F.col("outcome") == "miss", 1)).alias("misses"),
        F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"),
        F.sum("n_rows").cast("bigint").alias("rows"))


def reject_reason_counts(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason."""
    return intake.request_rejects(messages).groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"))


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Message ids stored two or more times, with receive counts and span."""
    return (messages.groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.max("receive_count").alias("max_receive_count"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("copies") >= 2))


def requests_per_tenant(messages: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """Per requested tenant: lookups, first and last arrival, rows it owns."""
    reqs = intake.lookup_requests(messages)
    per = reqs.groupBy(key).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_arrival"),
        F.max("requested_at").alias("last_arrival"))
    owned = row_counts(rows, key)
    return per.join(owned, key, "left").select(
        key, "requests", "first_arrival", "last_arrival",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("owned_rows"))


def queue_lag_daily(messages: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per UTC day of sending: messages, largest wait to first receipt, late ones."""
    first = intake.first_copies(messages)
    lag = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    return (first.select(utc_day("sent_at").alias("day"), lag.alias("lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag_s"),
                 F.count(F.when(F.col("lag") > F.lit(late_after_s), 1)).alias("late")))


def tenant_batch_plan(batches: DataFrame, requests_answered: DataFrame, key: str = KEY,
                      size: int = 100) -> DataFrame:
    """Per tenant: answered requests, rows, batches, full batches, last batch size."""
    per = batches.groupBy(key).agg(
        F.sum("n_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("n_rows") == size, 1)).alias("full_batches"),
        F.max_by("n_rows", "batch_no").cast("int").alias("last_batch_rows"))
    reqs = requests_answered.groupBy(key).agg(F.count_distinct("message_id").alias("requests"))
    return per.join(reqs, key, "left").select(
        key, F.coalesce(F.col("requests"), F.lit(0)).alias("requests"), "rows", "batches",
        "full_batches", "last_batch_rows")


def delivery_summary(batches: DataFrame, receipts: DataFrame, key: str = KEY) -> DataFrame:
    """Per tenant: batches, delivered, failed, attempts, rows delivered."""
    joined = batches.select(key, "batch_no", "n_rows").join(receipts, [key, "batch_no"], "left")
    ok = F.coalesce(F.col("delivered"), F.lit(False))
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(ok, 1)).alias("delivered"),
        F.count(F.when(~ok, 1)).alias("failed"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.sum(F.when(ok, F.col("n_rows"))), F.lit(0)).cast("bigint")
        .alias("rows_delivered"))


def delivery_failures(batches: DataFrame, receipts: DataFrame, key: str = KEY) -> DataFrame:
    """Receipts of undelivered batches with the batch's row count."""
    failed = receipts.where(~F.col("delivered"))
    return failed.join(batches.select(key, "batch_no", "n_rows"), [key, "batch_no"], "inner") \
        .select(key, "batch_no", "attempts", "status", "n_rows")
