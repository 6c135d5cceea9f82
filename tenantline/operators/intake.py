"""Request intake: one row per queue message, decoded, classified and checked.

The queue hands out a message more than once (redeliveries) and replayed
loads copy rows, so every job starts from :func:`first_copies`: one row per
``message_id``, the copy received first.  That is a map-side-combined
aggregate (``min`` over a struct), not a window, so a message id that is
copied a million times still costs one small partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantline.functions import requests as rq

MESSAGE_COLUMNS = ["message_id", "body", "sent_at", "received_at", "receive_count"]


def first_copies(messages: DataFrame) -> DataFrame:
    """One row per message_id: the copy with the smallest received_at, then receive_count.

    Also carries ``copies``, the number of stored rows of that message id.
    """
    first = F.min(F.struct("received_at", "receive_count", "body", "sent_at")).alias("_first")
    return (
        messages.groupBy("message_id")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(
            "message_id",
            F.col("_first.body").alias("body"),
            F.col("_first.sent_at").alias("sent_at"),
            F.col("_first.received_at").alias("received_at"),
            F.col("_first.receive_count").alias("receive_count"),
            "copies",
        )
    )


def decode_requests(messages: DataFrame) -> DataFrame:
    """``(message_id, query)``: the trimmed query string, null for bad bodies."""
    return first_copies(messages).select("message_id", rq.query_text(F.col("body")).alias("query"))


def classified(messages: DataFrame, table: str = rq.DEFAULT_TABLE) -> DataFrame:
    """First copies with ``query``, ``type`` and, for rejects, ``reason``.

    Columns: message_id, body, sent_at, received_at, receive_count, copies,
    query, type, reason.  ``reason`` is null exactly for tenant lookups.
    """
    base = first_copies(messages).withColumn("query", rq.query_text(F.col("body")))
    typed = base.withColumn("type", rq.request_type(F.col("query"), table))
    return typed.withColumn("reason", rq.reject_reason(F.col("body"), F.col("type")))


def classify_requests(messages: DataFrame, table: str = rq.DEFAULT_TABLE) -> DataFrame:
    """``(message_id, type)`` for every distinct message id."""
    return classified(messages, table).select("message_id", "type")


def _fields(df: DataFrame, table: str) -> list[Column]:
    look = rq.lookup_fields(F.col("query"), table)
    recent = rq.recent_fields(F.col("query"), table)
    is_lookup = F.col("type") == F.lit("tenant_lookup")
    return [
        F.when(is_lookup, look["tenant_id"]).alias("tenant_id"),
        F.when(is_lookup, look["select_list"]).otherwise(recent["select_list"]).alias("select_list"),
        F.when(is_lookup, look["order_by"]).alias("order_by"),
        F.when(is_lookup, look["row_limit"]).alias("row_limit"),
        F.when(~is_lookup, recent["days"]).alias("days"),
        F.when(~is_lookup, recent["tail"]).alias("tail"),
    ]


def request_fields(messages: DataFrame, table: str = rq.DEFAULT_TABLE,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Fields of every supported request.

    Columns: message_id, type, tenant_id, select_list, order_by, row_limit,
    days, then the ``keep`` columns (for instance ``received_at``), then the
    raw ``tail`` of a recent-changes request (text between ``) `` and ``;``).
    """
    df = classified(messages, table).where(F.col("type").isNotNull())
    return df.select("message_id", "type", *_fields(df, table), *keep)


def lookup_requests(messages: DataFrame, table: str = rq.DEFAULT_TABLE) -> DataFrame:
    """Tenant-lookup requests: ``(message_id, tenant_id, requested_at, ...)``.

    ``requested_at`` is the message's arrival, its earliest ``received_at``.
    Select list, sort keys and limit ride along for clause-honouring jobs.
    """
    fields = request_fields(messages, table, keep=("received_at",))
    return fields.where(F.col("type") == "tenant_lookup").select(
        "message_id", "tenant_id", F.col("received_at").alias("requested_at"),
        "select_list", "order_by", "row_limit")


def request_rejects(messages: DataFrame, table: str = rq.DEFAULT_TABLE) -> DataFrame:
    """``(message_id, body, reason)`` for every message the export does not answer."""
    return classified(messages, table).where(F.col("reason").isNotNull()).select(
        "message_id", "body", "reason")
