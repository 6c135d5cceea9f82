"""Key profiles of the tenant table and of the request stream.

Exact profiles are aggregates with map-side combining.  The bounded-memory
variants keep a fixed-size summary per partition and merge summaries, so
their memory does not grow with the number of tenants:

* heavy hitters: a Misra-Gries summary of ``k`` counters per partition;
  summed across partitions every estimate is at most the true count and at
  least ``true - N / (k + 1)``;
* distinct counts: HyperLogLog sketches (``hll_sketch_agg``), which count
  exactly while they are in their small-set mode;
* quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna summaries).
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "tenant_id"


def tenant_row_counts(rows: DataFrame, key: str = KEY, record: str = "id") -> DataFrame:
    """``(key, rows, distinct_ids, share)`` per key value, the null key included."""
    total = rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(record)).alias("distinct_ids"),
    )
    return counts.select(key, "rows", "distinct_ids",
                         (F.col("rows") / total.cast("double")).alias("share"))


def hot_tenants(rows: DataFrame, min_share: float = 0.01, key: str = KEY) -> DataFrame:
    """Non-null keys owning at least ``min_share`` of all rows, ranked by rows.

    At most ``1 / min_share`` keys qualify, so the ranking window runs over a
    bounded set.
    """
    total = rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    hot = counts.withColumn("share", F.col("rows") / total.cast("double")).where(
        F.col("share") >= F.lit(float(min_share)))
    return hot.select(key, "rows", "share",
                      F.rank().over(Window.orderBy(F.col("rows").desc())).cast("int").alias("rank"))


def _misra_gries(key: str, k: int):
    """Arrow function: one Misra-Gries summary (at most ``k`` counters) per partition."""

    def run(batches):
        counters: dict = {}
        seen = 0
        for batch in batches:
            col = batch.column(0)
            seen += batch.num_rows
            counts = pa.compute.value_counts(col.drop_null()) if col.null_count else \
                pa.compute.value_counts(col)
            for item in counts.to_pylist():
                value, n = item["values"], item["counts"]
                counters[value] = counters.get(value, 0) + n
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from all and drop the rest.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {v: c - cut for v, c in counters.items() if c > cut}
        if counters:
            yield pa.RecordBatch.from_pydict(
                {key: list(counters.keys()), "est": list(counters.values())},
                schema=pa.schema([(key, pa.string()), ("est", pa.int64())]))

    return run


def approx_hot_tenants(rows: DataFrame, min_share: float = 0.01, key: str = KEY) -> DataFrame:
    """Heavy keys from per-partition Misra-Gries summaries.

    With ``eps = min(0.01, min_share / 4)`` and ``k = ceil(1 / eps)`` counters,
    every estimate lies in ``[true - eps * N, true]``.  Keys with an estimate
    of at least ``(min_share - eps) * N`` are reported, so every key at or
    above ``min_share`` appears and none below ``min_share / 2`` does.
    """
    eps = min(0.01, min_share / 4.0)
    k = int(math.ceil(1.0 / eps))
    total = rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    keyed = rows.select(F.col(key).cast("string").alias(key)).where(F.col(key).isNotNull())
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("est", T.LongType())])
    summaries = keyed.mapInArrow(_misra_gries(key, k), schema)
    merged = summaries.groupBy(key).agg(F.sum("est").alias("est_rows"))
    threshold = (F.lit(min_share - eps) * total).cast("double")
    return merged.where(F.col("est_rows") >= threshold).select(
        key, F.col("est_rows").cast("bigint").alias("est_rows"),
        (F.col("est_rows") / total.cast("double")).alias("est_share"))


def approx_distinct(df: DataFrame, col: str, lg_k: int = 14) -> DataFrame:
    """One-row estimate of the distinct non-null values of ``col`` (HLL sketch).

    The sketch skips empty strings, so every value gets a letter in front.
    """
    value = F.concat(F.lit("v"), F.col(col).cast("string"))
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("est"))


def nearest_rank_quantiles(values: DataFrame, col: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank quantiles of an integer column, plus count, max and total.

    The values are first reduced to a histogram (one row per distinct value),
    so the cumulative window runs over distinct values only.
    """
    hist = values.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_n").over(w))
    total_n = F.sum("_n").over(Window.partitionBy())
    cum = cum.withColumn("_all", total_n)
    aggs = [F.sum("_n").alias("requests"), F.max(col).alias("max"),
            F.sum(F.col(col) * F.col("_n")).alias("total")]
    for q in qs:
        name = f"p{int(round(q * 100))}"
        aggs.append(F.min(F.when(F.col("_cum") >= F.ceil(F.col("_all") * F.lit(q)), F.col(col)))
                    .alias(name))
    return cum.agg(*aggs)


def approx_quantiles(values: DataFrame, col: str, qs=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Bounded-memory quantile estimates (rank error about ``1 / accuracy``)."""
    est = F.percentile_approx(F.col(col), list(qs), accuracy)
    out = values.agg(F.count(F.lit(1)).alias("requests"), est.alias("_q"), F.max(col).alias("max"))
    cols = [F.col("requests")]
    for i, q in enumerate(qs):
        cols.append(F.col("_q")[i].cast("bigint").alias(f"p{int(round(q * 100))}"))
    return out.select(*cols, F.col("max").cast("bigint").alias("max"))


def _normal_key(c):
    """Trimmed, ASCII lower-cased key with underscores read as hyphens."""
    trimmed = F.regexp_replace(c, r"\A\s+|\s+\z", "")
    lowered = F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.translate(lowered, "_", "-")


def tenant_key_variants(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Tenant keys that collide with another key once spacing, case and ``_``/``-`` are ignored.

    One row per stored variant: ``(normal_key, tenant_id, rows, variants)``,
    where ``variants`` counts the distinct stored spellings of that normal
    key (at least 2).  Both steps are aggregates; no key set is collected.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    normal = counts.withColumn("normal_key", _normal_key(F.col(key)))
    spellings = normal.groupBy("normal_key").agg(F.count(F.lit(1)).alias("variants"))
    return normal.join(spellings.where(F.col("variants") > 1), "normal_key").select(
        "normal_key", key, "rows", "variants")


def latest_records(rows: DataFrame, record: str = "id", changed: str = "updated_at",
                   version: str = "version", landed: str = "ingested_at") -> DataFrame:
    """One row per record id: its newest version (latest change, then version, then landing).

    Exact copies and superseded versions drop out.  ``max_by`` over a struct
    is combined map-side, so an id copied a million times costs one partial
    row per partition.
    """
    cols = rows.columns
    order = F.struct(F.col(changed), F.col(version), F.col(landed))
    newest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), order).alias("_tl_row")
    return rows.groupBy(record).agg(newest).select("_tl_row.*")
