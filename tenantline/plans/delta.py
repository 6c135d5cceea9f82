"""Answers to a tenant's repeated requests with only what is new since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.functions.jsonenc import record_json
from tenantline.operators import delivery, intake
from tenantline.operators.batching import BATCH_SIZE, ORDER_COLUMNS, ascending, payload_batches, write_payloads
from tenantline.operators.nearest import next_event
from tenantline.operators.sequence import number_within
from tenantline.plans import export, jobs
from tenantline.session import materialize

KEY = "tenant_id"


def request_spans(requests: DataFrame, key: str = KEY) -> DataFrame:
    """``(key, message_id, since, until)``: the time each request accounts for.

    A span ends with the request's arrival and begins after the tenant's request before it; the first
    has no beginning.  Of requests that arrive together the one with the smallest id counts.
    """
    told = requests.groupBy(key, "requested_at").agg(F.min("message_id").alias("message_id"))
    turns = materialize(export.indexed_requests(told, key))
    before = turns.select(F.col(key).alias("_key"), (F.col("j") + 1).alias("_j"), F.col("requested_at").alias("since"))
    return turns.join(before, (F.col(key) == F.col("_key")) & (F.col("j") == F.col("_j")), "left").select(
        key, "message_id", "since", F.col("requested_at").alias("until"))


def delta_batches(requests: DataFrame, rows: DataFrame, key: str = KEY, landed: str = "ingested_at", size: int = BATCH_SIZE,
                  order_cols=ORDER_COLUMNS) -> DataFrame:
    """``(key, message_id, since, until, batch_no, n_rows, payload)``: each row in the first request after it landed.

    Rows that landed after their tenant's last request wait for the next one.  Requests without new rows
    have no batch.
    """
    spans = materialize(request_spans(requests, key))
    wanted = export.requested_rows(rows, spans, key)
    matched = next_event(wanted, spans, key, landed, "until").where("event is not null")
    numbered = number_within(matched.withColumn("_request", F.col("event.message_id")), ["_request"], ascending(order_cols), out="_place")
    encoded = numbered.select(F.col(f"event.{key}").alias(key), "event.message_id", "event.since", "event.until", "_place",
                              record_json(rows).alias("json"))
    return payload_batches(encoded, [key, "message_id", "since", "until"], "_place", size)


def tenant_delta_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deltas of all queued lookups, written and then posted with up to three attempts each."""
    out = jobs.run_folder(spark, "tenant_delta_export")
    requests = intake.lookup_requests(jobs.messages(spark, folder))
    batches = write_payloads(delta_batches(requests, jobs.businesses(spark, folder)), f"{out}/batches")
    script = delivery.attach_script(batches, jobs.responses(spark, folder))
    delivery.deliver_and_record(script, delivery.ScriptedEndpoint(jobs.AS_OF), out, key="message_id", fail_on_undelivered=False)
    return batches
