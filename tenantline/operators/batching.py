"""Cutting a tenant's ordered rows into batches of at most ``size`` rows.

Positions come from :func:`tenantline.operators.sequence.number_within`, so a
tenant's rows are numbered without sending them to one task.  A batch is then
the group ``(tenant, position div size)``: at most ``size`` rows, so the
``collect_list`` that builds its payload is bounded, and a hot tenant's
batches spread over as many shuffle keys as it has batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantline.functions.jsonenc import ordered_json_array, record_json
from tenantline.operators.sequence import number_within

BATCH_SIZE = 100

#: Payloads in a row group of a written table, some 10 to 20 MB with rows of usual length.
GROUP_PAYLOADS = 250


def with_json(rows: DataFrame, out: str = "json") -> DataFrame:
    """Add the row's JSON record (all columns, table order, nulls kept)."""
    return rows.withColumn(out, record_json(rows))


ORDER_COLUMNS = ("ingested_at", "id", "version")


def ascending(cols: Sequence[str]) -> list[Column]:
    """Ascending sort expressions, nulls first (null is the smallest value)."""
    return [F.col(c).asc_nulls_first() for c in cols]


def batch_by_size(rows: DataFrame, key: str = "tenant_id", size: int = BATCH_SIZE,
                  order_cols: Sequence[str] = ORDER_COLUMNS,
                  landed: str = "ingested_at") -> DataFrame:
    """One row per batch: ``(key, batch_no, n_rows, first_<landed>, last_<landed>)``.

    Rows with a null key are left out; each tenant's rows are cut, ascending
    on ``order_cols``, into consecutive batches of ``size`` (the last holds
    the rest).  Only the key and order columns are read.
    """
    cols = [key] + [c for c in dict.fromkeys([landed, *order_cols]) if c != key]
    keyed = rows.where(F.col(key).isNotNull()).select(*cols)
    numbered = number_within(keyed, [key], ascending(order_cols), out="_tl_pos")
    return (
        numbered.withColumn("batch_no", F.expr(f"_tl_pos div {size}"))
        .groupBy(key, "batch_no")
        .agg(F.count(F.lit(1)).cast("int").alias("n_rows"),
             F.min(landed).alias(f"first_{landed}"),
             F.max(landed).alias(f"last_{landed}"))
    )


def payload_batches(numbered: DataFrame, keys: Sequence[str], position: str,
                    size: int = BATCH_SIZE, json_col: str = "json") -> DataFrame:
    """Group numbered JSON records into ``(keys..., batch_no, n_rows, payload)``."""
    batched = numbered.withColumn("batch_no", F.expr(f"`{position}` div {size}"))
    return batched.groupBy(*keys, "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        ordered_json_array(F.struct(F.col(position).alias("pos"), F.col(json_col).alias("json")))
        .alias("payload"),
    )


def write_payloads(batches: DataFrame, path: str) -> DataFrame:
    """Write a table of payloads, replacing what is at ``path``, and return it as written.

    Spark's Parquet reader holds thousands of rows at a time but never more than one row group, so small
    row groups keep the memory of a task that posts or parses payloads from growing with the table.
    """
    batches.write.mode("overwrite").option("parquet.block.row.count.limit", GROUP_PAYLOADS).parquet(path, compression="zstd")
    return batches.sparkSession.read.parquet(path)


def tenant_row_groups(rows: DataFrame, key: str = "tenant_id", part_rows: int = 1000,
                      order_cols: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Each tenant's rows as ordered lists, in parts of at most ``part_rows`` rows.

    ``(key, part, n_rows, rows)``: ``rows`` is an array of row structs in
    ``order_cols`` order, duplicates kept; concatenating a tenant's parts in
    ``part`` order gives all its rows.  A tenant's rows are never gathered
    into one list, so a hot tenant becomes many bounded parts.
    """
    keyed = rows.where(F.col(key).isNotNull())
    cols = keyed.columns
    numbered = number_within(keyed, [key], ascending(order_cols), out="_tl_pos")
    parted = numbered.withColumn("part", F.expr(f"_tl_pos div {part_rows}"))
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("_tl_pos").alias("pos"), F.struct(*[F.col(f"`{c}`") for c in cols]).alias("row"))))
    return parted.groupBy(key, "part").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.transform(ordered, lambda s: s["row"]).alias("rows"))
