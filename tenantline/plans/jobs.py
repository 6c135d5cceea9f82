"""Runnable jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the inputs as Parquet tables (``businesses``,
``request_messages``, ``tenant_activations``, ``delivery_responses``).
Jobs that write tables put them under a fresh run folder inside the shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.functions.jsonenc import positional_json, record_json
from tenantline.operators import activation, history, intake, lookup, profile, rows as rowops
from tenantline.operators import delivery
from tenantline.operators.batching import BATCH_SIZE, ORDER_COLUMNS, ascending, batch_by_size
from tenantline.operators.batching import payload_batches, write_payloads
from tenantline.operators.sequence import number_within
from tenantline.plans import delivered, export, reports
from tenantline.session import scratch_path
from tenantline.sources import clustered, tables

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
AS_OF_TEXT = "2026-07-01 00:00:00+00:00"
KEY = "tenant_id"


def businesses(spark: SparkSession, folder: str) -> DataFrame:
    return tables.table_scan(spark, tables.table_path(folder, "businesses"))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_messages(spark, tables.table_path(folder, "request_messages"))


def activations(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_activations(spark, tables.table_path(folder, "tenant_activations"))


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_responses(spark, tables.table_path(folder, "delivery_responses"))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's written tables."""
    return scratch_path(spark, f"{job}/{uuid.uuid4().hex}")


def most_frequent_tenant(rows: DataFrame, key: str = KEY) -> str | None:
    """The non-null key with the most rows (ties to the smallest key)."""
    top = (rows.where(F.col(key).isNotNull()).groupBy(key).count()
           .orderBy(F.col("count").desc(), F.col(key)).first())
    return top[key] if top else None


# ---- scans and projections -------------------------------------------------

def table_scan_job(spark, folder):
    """Snapshot of the tenant table, every column as stored."""
    return businesses(spark, folder)


def table_schema_job(spark, folder):
    """The tenant table's columns and their Spark SQL types."""
    return tables.table_schema(spark, businesses(spark, folder))


def keyed_rows_job(spark, folder):
    """Rows that carry a tenant key."""
    return lookup.keyed_rows(businesses(spark, folder))


def tenant_filter_job(spark, folder, tenant: str | None = None):
    """Rows of one tenant (default: the tenant with the most rows)."""
    rows = businesses(spark, folder)
    tenant = tenant if tenant is not None else most_frequent_tenant(rows)
    return lookup.tenant_filter(rows, tenant)


def project_columns_job(spark, folder, names="id, name, balance, updated_at"):
    """A caller's column list over the tenant table."""
    return rowops.project_columns(businesses(spark, folder), names)


def recent_changes_job(spark, folder, days: int = 7, as_of=AS_OF_TEXT):
    """Rows of all tenants changed in the last ``days`` days before ``as_of``."""
    return rowops.recent_changes(businesses(spark, folder), days, as_of)


def tenant_clustered_table_job(spark, folder, file_rows: int = clustered.FILE_ROWS):
    """Write the tenant table clustered by tenant; rows and files of each tenant."""
    return clustered.write_clustered(businesses(spark, folder), run_folder(spark, "clustered"), file_rows=file_rows)


def late_rows_job(spark, folder, max_lag_s: float = 3600.0):
    """Rows that landed more than an hour after their change."""
    return rowops.late_rows(businesses(spark, folder), max_lag_s)


def record_history_job(spark, folder):
    """Every record version that was ever valid, with the time it was replaced."""
    return history.record_history(businesses(spark, folder))


def record_changes_job(spark, folder):
    """What each new version of a record changed, field by field."""
    return history.record_changes(history.record_history(businesses(spark, folder)))


def order_by_job(spark, folder):
    """The tenant table numbered by balance descending, then id."""
    return rowops.order_by(businesses(spark, folder), [("balance", True), ("id", False)])


def limit_top_k_job(spark, folder, k: int = 10):
    """The k most recently changed rows (updated_at descending, then id)."""
    return rowops.limit_top_k(businesses(spark, folder), [("updated_at", True), ("id", False)], k)


def tenant_recent_changes_job(spark, folder, tenant: str | None = None, days: int = 7,
                              as_of=AS_OF_TEXT, k: int = 100):
    """One tenant's rows changed in the last ``days`` days, newest first, at most k."""
    rows = businesses(spark, folder)
    tenant = tenant if tenant is not None else most_frequent_tenant(rows)
    recent = rowops.recent_changes(lookup.tenant_filter(rows, tenant), days, as_of)
    return rowops.limit_top_k(recent, [("updated_at", True), ("id", False)], k)


def recent_change_counts_job(spark, folder, days: int = 7, as_of=AS_OF_TEXT):
    """Per tenant: rows and records changed recently, and the last change."""
    recent = rowops.recent_changes(businesses(spark, folder), days, as_of)
    return recent.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_distinct("id").alias("records"),
                                   F.max("updated_at").alias("last_update"))


# ---- JSON encodings --------------------------------------------------------

def json_records_job(spark, folder):
    """Each row as a JSON object keyed by column name, nulls kept."""
    rows = businesses(spark, folder)
    return rows.select("id", record_json(rows).alias("json"))


def json_records_sparse_job(spark, folder, unnamed: bool = False):
    """Each row as a JSON object without null fields (optionally keys col<i>)."""
    rows = businesses(spark, folder)
    names = [None] * len(rows.columns) if unnamed else None
    return rows.select("id", record_json(rows, names=names, keep_nulls=False,
                                         unnamed_prefix="col").alias("json"))


def json_records_positional_job(spark, folder):
    """Each row as ``{"field0": ..}``: numbers bare, everything else quoted."""
    rows = businesses(spark, folder)
    return rows.select("id", positional_json(rows).alias("json"))


def json_array_payload_job(spark, folder):
    """Per tenant and UTC landing day: the rows' JSON records as one array."""
    rows = lookup.keyed_rows(businesses(spark, folder))
    rec = rows.select(KEY, rowops.utc_day("ingested_at").alias("day"), *ORDER_COLUMNS,
                      record_json(rows).alias("json"))
    sort = F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.col("json"))
    from tenantline.functions.jsonenc import ordered_json_array
    return rec.groupBy(KEY, "day").agg(F.count(F.lit(1)).alias("n_rows"),
                                       ordered_json_array(sort).alias("payload"))


# ---- requests ----------------------------------------------------------------

def request_decode_job(spark, folder):
    """The trimmed query string of each distinct message."""
    return intake.decode_requests(messages(spark, folder))


def request_classify_job(spark, folder):
    """tenant_lookup / recent_changes / null per distinct message."""
    return intake.classify_requests(messages(spark, folder))


def request_fields_job(spark, folder):
    """Tenant, select list, sort keys, limit and days of supported requests."""
    return intake.request_fields(messages(spark, folder)).drop("tail")


def request_rejects_job(spark, folder):
    """Messages the export does not answer, with a reason; written to their own table."""
    out = run_folder(spark, "request_rejects")
    intake.request_rejects(messages(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def reject_reason_counts_job(spark, folder):
    return reports.reject_reason_counts(messages(spark, folder))


def message_redeliveries_job(spark, folder):
    return reports.message_redeliveries(messages(spark, folder))


def queue_lag_daily_job(spark, folder):
    return reports.queue_lag_daily(messages(spark, folder))


# ---- lookups -------------------------------------------------------------------

def _lookups(spark, folder):
    return intake.lookup_requests(messages(spark, folder)), businesses(spark, folder)


def tenant_lookup_job(spark, folder):
    """Every row of each lookup request's tenant."""
    reqs, rows = _lookups(spark, folder)
    return lookup.tenant_lookup(reqs, rows)


def lookup_at_arrival_job(spark, folder):
    """Lookup rows that had landed by the request's arrival."""
    reqs, rows = _lookups(spark, folder)
    return lookup.lookup_at_arrival(reqs, rows)


def lookup_misses_job(spark, folder):
    reqs, rows = _lookups(spark, folder)
    return lookup.lookup_misses(reqs, rows).select("message_id", KEY, "requested_at")


def lookup_counts_job(spark, folder):
    reqs, rows = _lookups(spark, folder)
    return lookup.lookup_counts(reqs, rows)


def miss_near_matches_job(spark, folder):
    reqs, rows = _lookups(spark, folder)
    return lookup.miss_near_matches(lookup.lookup_misses(reqs, rows), rows)


def requests_per_tenant_job(spark, folder):
    return reports.requests_per_tenant(messages(spark, folder), businesses(spark, folder))


def request_outcomes_job(spark, folder):
    out = reports.request_outcomes(messages(spark, folder), businesses(spark, folder))
    return out.drop("_tl_arrival")


def export_volume_daily_job(spark, folder):
    return reports.export_volume_daily(messages(spark, folder), businesses(spark, folder))


def _fanout(spark, folder):
    reqs, rows = _lookups(spark, folder)
    counts = lookup.row_counts(rows)
    return reqs.join(counts, KEY, "left").select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n"))


def lookup_fanout_quantiles_job(spark, folder):
    """Count, nearest-rank p50/p90/p99, max and total of rows per lookup."""
    out = profile.nearest_rank_quantiles(_fanout(spark, folder), "n")
    return out.select(*[F.col(c).cast("bigint") for c in
                        ["requests", "p50", "p90", "p99", "max", "total"]])


def approx_lookup_fanout_quantiles_job(spark, folder):
    return profile.approx_quantiles(_fanout(spark, folder), "n")


def approx_distinct_tenants_job(spark, folder):
    """HLL estimates of distinct requested tenants and distinct owning tenants."""
    reqs, rows = _lookups(spark, folder)
    asked = profile.approx_distinct(reqs, KEY).select(F.col("est").alias("requested_est"))
    owning = profile.approx_distinct(rows, KEY).select(F.col("est").alias("owning_est"))
    return asked.select(F.col("requested_est").cast("bigint"),
                        owning.select(F.col("owning_est").cast("bigint")).scalar()
                        .alias("owning_est"))


# ---- profiles --------------------------------------------------------------------

def tenant_row_counts_job(spark, folder):
    return profile.tenant_row_counts(businesses(spark, folder))


def tenant_key_variants_job(spark, folder):
    """Tenant keys that differ from another only by spacing, case or ``_``/``-``."""
    return profile.tenant_key_variants(businesses(spark, folder))


def latest_records_job(spark, folder):
    """The newest version of every record id, copies removed."""
    return profile.latest_records(businesses(spark, folder))


def unreachable_rows_job(spark, folder):
    """Rows whose tenant key no lookup request can name."""
    return rowops.unreachable_rows(businesses(spark, folder))


def hot_tenants_job(spark, folder, min_share: float = 0.01):
    return profile.hot_tenants(businesses(spark, folder), min_share)


def approx_hot_tenants_job(spark, folder, min_share: float = 0.01):
    return profile.approx_hot_tenants(businesses(spark, folder), min_share)


# ---- activation --------------------------------------------------------------------

def tenant_first_activation_job(spark, folder):
    return activation.tenant_first_activation(activations(spark, folder),
                                              businesses(spark, folder))


def active_tenant_filter_job(spark, folder):
    return activation.active_tenant_filter(businesses(spark, folder), activations(spark, folder))


def activation_replay_job(spark, folder):
    return activation.activation_replay(businesses(spark, folder), activations(spark, folder))


def active_batches(rows: DataFrame, acts: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Rows passed by the activation filter, batched per tenant as JSON arrays."""
    passed = activation.active_tenant_filter(rows, acts).drop("activated_at")
    numbered = number_within(passed, [KEY], ascending(ORDER_COLUMNS), out="r")
    encoded = numbered.select(KEY, "r", record_json(passed).alias("json"))
    return payload_batches(encoded, [KEY], "r", size).select(KEY, "batch_no", "n_rows", "payload")


def active_tenant_export_job(spark, folder):
    """Batches of activated tenants' rows landed since activation, delivered."""
    batches = active_batches(businesses(spark, folder), activations(spark, folder))
    out = run_folder(spark, "active_tenant_export")
    written = write_payloads(batches, f"{out}/batches")
    script = delivery.attach_script(written, responses(spark, folder))
    try:
        delivery.deliver_and_record(script, delivery.ScriptedEndpoint(AS_OF), out)
    except delivery.UndeliveredBatches:
        pass
    return written


# ---- batching and export ------------------------------------------------------------

def tenant_row_groups_job(spark, folder, part_rows: int = 1000):
    """Each tenant's rows as ordered lists in bounded parts."""
    from tenantline.operators.batching import tenant_row_groups
    return tenant_row_groups(businesses(spark, folder), part_rows=part_rows)


def batch_by_size_job(spark, folder, size: int = BATCH_SIZE):
    return batch_by_size(businesses(spark, folder), size=size)


def tenant_export_batches(spark, folder) -> DataFrame:
    reqs, rows = _lookups(spark, folder)
    return export.tenant_batches(reqs, rows)


def tenant_export_job(spark, folder):
    """The full export: rejects, misses and batches written, batches delivered."""
    out = run_folder(spark, "tenant_export")
    written = export.run_export(messages(spark, folder), businesses(spark, folder), out)
    batches = spark.read.parquet(written.batches)
    script = delivery.attach_script(batches, responses(spark, folder))
    try:
        delivery.deliver_and_record(script, delivery.ScriptedEndpoint(AS_OF), out)
    except delivery.UndeliveredBatches:
        # Receipts are written; the undelivered batches are listed there.
        pass
    return batches


def batch_per_request_job(spark, folder):
    reqs, rows = _lookups(spark, folder)
    return export.request_batches(reqs, rows)


def tenant_batch_plan_job(spark, folder):
    reqs, rows = _lookups(spark, folder)
    batches = export.tenant_batches(reqs, rows)
    answered = lookup.lookup_counts(reqs, rows)
    return reports.tenant_batch_plan(batches, answered)


def _receipts(spark, folder):
    """Export batches (written) and their delivery receipts (written)."""
    out = run_folder(spark, "delivery")
    batches = write_payloads(tenant_export_batches(spark, folder), f"{out}/batches")
    script = delivery.attach_script(batches, responses(spark, folder))
    try:
        path = delivery.deliver_and_record(script, delivery.ScriptedEndpoint(AS_OF), out)
    except delivery.UndeliveredBatches as failed:
        path = failed.receipts_path
    return batches, spark.read.parquet(path), out


def http_batch_sink_job(spark, folder):
    """Receipts of posting every export payload (the job fails if any stays undelivered)."""
    _, receipts, _ = _receipts(spark, folder)
    return receipts


def retry_schedule_job(spark, folder):
    """Every delivery attempt with its status and the wait before the next one."""
    _, _, out = _receipts(spark, folder)
    return spark.read.parquet(f"{out}/attempts")


def delivery_failures_job(spark, folder):
    batches, receipts, _ = _receipts(spark, folder)
    return reports.delivery_failures(batches, receipts)


def delivery_summary_job(spark, folder):
    batches, receipts, _ = _receipts(spark, folder)
    return reports.delivery_summary(batches, receipts)


def load_delivered_rows_job(spark, folder):
    """The rows that reached the endpoint, written as a typed table."""
    batches, receipts, out = _receipts(spark, folder)
    delivered.delivered_rows(batches, receipts, businesses(spark, folder).schema).write.parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def request_delivery_job(spark, folder):
    """Each lookup request with how many of its rows reached the endpoint."""
    _, receipts, _ = _receipts(spark, folder)
    return delivered.request_delivery(*_lookups(spark, folder), receipts)


def delivery_rounds_job(spark, folder):
    """Deliver the export in rounds, each posting only the batches still pending."""
    out = run_folder(spark, "delivery_rounds")
    batches = write_payloads(tenant_export_batches(spark, folder), f"{out}/batches")
    scripted = delivery.attach_script(batches, responses(spark, folder))
    return delivery.delivery_rounds(scripted, delivery.ScriptedEndpoint(AS_OF), out)


def retry_after_parse_job(spark, folder):
    """Scripted Retry-After headers read as seconds or as an instant."""
    resp = responses(spark, folder).where(F.col("retry_after").isNotNull())
    resp = resp.dropDuplicates([KEY, "batch_no", "attempt"])
    return resp.select(KEY, "batch_no", "attempt", F.col("retry_after").alias("raw"),
                       delivery.retry_after_delay_col(F.col("retry_after")).alias("delay_s"),
                       delivery.retry_after_date_col(F.col("retry_after")).alias("retry_at"))


def http_row_sink_job(spark, folder, endpoint=None):
    """Post every tenant-table row as a positional JSON object, once, best effort.

    Without an ``endpoint`` the URL in the session's ``spark.tenantline.rows.url`` is used.  Where none
    is set this is the discard port of the executor's own host, so every row is reported with an error.
    """
    endpoint = endpoint or delivery.HttpEndpoint(spark.conf.get("spark.tenantline.rows.url", "http://127.0.0.1:9/"))
    out = run_folder(spark, "http_row_sink")
    delivery.post_rows(businesses(spark, folder), endpoint).write.parquet(out)
    return spark.read.parquet(out)
