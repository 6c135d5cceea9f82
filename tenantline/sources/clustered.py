"""A copy of a table laid out for lookups: each file holds a range of tenants, and an index says which.

``<folder>/data`` has the rows as Parquet, sorted by tenant, in files of bounded size.
``<folder>/index`` has one row per file with its first and last tenant.  A lookup reads the index, then
only the files whose range covers the tenant, so it lists and opens a few files however large the
table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.operators.sequence import number_within

KEY = "tenant_id"
FILE_ROWS = 100_000


def write_clustered(rows: DataFrame, folder: str, key: str = KEY, file_rows: int = FILE_ROWS) -> DataFrame:
    """Write ``rows`` under ``folder`` and return ``(key, rows, files)`` per tenant, null being one.

    Every file but the last holds ``file_rows`` rows exactly, so a tenant of ``r`` rows lies in at most
    ``2 + r / file_rows`` files.  Rows without a tenant come first.
    """
    spark = rows.sparkSession
    placed = number_within(rows, [], [F.col(key).asc_nulls_first()], out="_place") \
        .withColumn("_file", F.expr(f"cast(_place div {file_rows} as int)"))
    last = placed.agg(F.max("_file")).first()[0]
    placed.repartitionById((last or 0) + 1, F.col("_file")).sortWithinPartitions("_place").select(
        *[F.col(f"`{c}`") for c in rows.columns]).write.parquet(f"{folder}/data")
    held = spark.read.schema(rows.schema).parquet(f"{folder}/data").select(F.col(key).alias("key"), F.input_file_name().alias("file")) \
        .groupBy("file", "key").agg(F.count(F.lit(1)).alias("rows"))
    held.write.parquet(f"{folder}/tenants")
    held = spark.read.parquet(f"{folder}/tenants")
    held.groupBy("file").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.sum("rows").alias("rows")) \
        .write.parquet(f"{folder}/index")
    return held.groupBy(F.col("key").alias(key)).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def clustered_files(spark: SparkSession, folder: str, tenant: str) -> list[str]:
    """The files that may hold rows of ``tenant``."""
    found = spark.read.parquet(f"{folder}/index").where((F.col("first") <= tenant) & (F.col("last") >= tenant))
    return [r["file"] for r in found.select("file").collect()]


def clustered_lookup(spark: SparkSession, folder: str, tenant: str, key: str = KEY) -> DataFrame:
    """The rows of one tenant, read from its files alone."""
    table = spark.read.parquet(f"{folder}/data")
    files = clustered_files(spark, folder, tenant)
    own = spark.read.schema(table.schema).parquet(*files) if files else table.where("false")
    return own.where(F.col(key) == tenant)
