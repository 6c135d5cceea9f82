"""Tenant activation: a control stream that switches tenants on for good.

A tenant is activated by any activation event with a non-null, non-empty
tenant id; its activation time is the earliest such event.  Matching to the
tenant table is exact, so a padded id activates only rows stored with the
same padding.  First activations are an aggregate (one row per tenant), and
the tenant table joins them on the key; no per-tenant state is held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "tenant_id"


def valid_activations(activations: DataFrame, key: str = KEY) -> DataFrame:
    return activations.where(F.col(key).isNotNull() & (F.col(key) != F.lit("")))


def first_activations(activations: DataFrame, key: str = KEY,
                      at: str = "activated_at") -> DataFrame:
    """``(key, activated_at)``: the earliest activation per tenant."""
    return valid_activations(activations, key).groupBy(key).agg(F.min(at).alias("activated_at"))


def tenant_first_activation(activations: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """First activation per tenant with event count, its channel and row ownership."""
    acts = valid_activations(activations, key)
    firsts = acts.groupBy(key).agg(
        F.min("activated_at").alias("activated_at"),
        F.count_distinct("activation_id").alias("activations"),
        F.min_by("channel", F.struct("activated_at", "activation_id")).alias("channel"),
    )
    owners = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_tl_owner")).distinct()
    joined = firsts.join(owners, firsts[key] == owners["_tl_owner"], "left")
    return joined.select(key, "activated_at", "activations", "channel",
                         F.col("_tl_owner").isNotNull().alias("owns_rows"))


def _with_activation(rows: DataFrame, activations: DataFrame, key: str) -> DataFrame:
    firsts = first_activations(activations, key).withColumnRenamed(key, "_tl_key")
    joined = rows.join(firsts, rows[key] == firsts["_tl_key"], "inner")
    return joined.drop("_tl_key")


def active_tenant_filter(rows: DataFrame, activations: DataFrame, key: str = KEY,
                         landed: str = "ingested_at") -> DataFrame:
    """Rows of activated tenants landed at or after the first activation, plus ``activated_at``."""
    joined = _with_activation(rows, activations, key)
    return joined.where(F.col(landed) >= F.col("activated_at"))


def activation_replay(rows: DataFrame, activations: DataFrame, key: str = KEY,
                      landed: str = "ingested_at") -> DataFrame:
    """Every row of an activated tenant with ``activated_at`` and ``released_at``.

    Rows landed before the activation are held until it and released with it;
    later rows are released as they land.
    """
    joined = _with_activation(rows, activations, key)
    return joined.withColumn("released_at", F.greatest(F.col(landed), F.col("activated_at")))
