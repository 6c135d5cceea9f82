"""Tenant lookups: joining requests to the rows of their tenant.

Matching is exact on the key text (case and spaces count); a null key never
matches.  Requests are the small side in practice, but both sides grow with
the data, so joins are left to the planner: adaptive execution broadcasts
the request side only when its measured size is under the broadcast
threshold and splits a hot tenant's partition when it is skewed.  Counts and
key sets are aggregated before they are joined, so a hot tenant contributes
one partial row per partition to the shuffle, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "tenant_id"


def keyed_rows(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Rows that carry a tenant; the key is returned as text."""
    out = rows.where(F.col(key).isNotNull())
    if dict(out.dtypes)[key] != "string":
        out = out.withColumn(key, F.col(key).cast("string"))
    return out


def tenant_filter(rows: DataFrame, tenant: str, key: str = KEY) -> DataFrame:
    """Rows of one tenant (exact match; pushed down to the Parquet scan)."""
    return rows.where(F.col(key) == F.lit(tenant))


def row_counts(rows: DataFrame, key: str = KEY) -> DataFrame:
    """``(key, n_rows)`` for every non-null key."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def tenant_lookup(requests: DataFrame, rows: DataFrame, key: str = KEY,
                  request_cols: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Every row of each request's tenant, prefixed by the request columns."""
    req = requests.select(*request_cols, F.col(key).alias("_tl_key"))
    joined = req.join(rows, req["_tl_key"] == rows[key], "inner")
    return joined.select(*[req[c] for c in request_cols], *[rows[f"`{c}`"] for c in rows.columns])


def lookup_at_arrival(requests: DataFrame, rows: DataFrame, key: str = KEY,
                      arrival: str = "requested_at", landed: str = "ingested_at") -> DataFrame:
    """As :func:`tenant_lookup`, keeping rows landed at or before the request's arrival."""
    req = requests.select("message_id", F.col(arrival).alias("_tl_arrival"), F.col(key).alias("_tl_key"))
    cond = (req["_tl_key"] == rows[key]) & (rows[landed] <= req["_tl_arrival"])
    joined = req.join(rows, cond, "inner")
    return joined.select(req["message_id"], req["_tl_arrival"].alias(arrival),
                         *[rows[f"`{c}`"] for c in rows.columns])


def lookup_misses(requests: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """Requests whose tenant owns no rows."""
    owners = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_tl_key")).distinct()
    return requests.join(owners, requests[key] == owners["_tl_key"], "left_anti")


def lookup_counts(requests: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """``(message_id, tenant_id, n_rows)`` for requests answered with rows."""
    counts = row_counts(rows, key)
    return requests.select("message_id", key).join(counts, key, "inner").select(
        "message_id", key, "n_rows")


def miss_near_matches(misses: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """Misses whose tenant id equals an owning tenant after trimming and ASCII lower-casing.

    Both sides are reduced to a normalised key first, so the join is an
    equi-join on that key (no pairwise comparison).
    """

    def norm(c):
        trimmed = F.regexp_replace(c, r"\A\s+|\s+\z", "")
        return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    owners = row_counts(rows, key).select(
        F.col(key).alias("tenant_id_owner"), "n_rows", norm(F.col(key)).alias("_tl_norm"))
    asked = misses.select("message_id", F.col(key).alias("requested_tenant"),
                          norm(F.col(key)).alias("_tl_norm"))
    return asked.join(owners, "_tl_norm").select(
        "message_id", "requested_tenant", F.col("tenant_id_owner").alias("tenant_id"),
        F.col("n_rows").alias("owned_rows"))
