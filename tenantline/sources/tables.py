"""Snapshot readers for the tenant table and the export's other inputs.

The tenant table is read with whatever schema it has: the export fixes the
schema when the job starts and carries every column.  The queue landing,
activation stream and endpoint scripts have declared schemas, so a malformed
file fails the read instead of silently changing column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
    T.StructField("sent_at", T.TimestampType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("receive_count", T.IntegerType(), False),
])

ACTIVATION_SCHEMA = T.StructType([
    T.StructField("activation_id", T.LongType(), False),
    T.StructField("tenant_id", T.StringType(), True),
    T.StructField("activated_at", T.TimestampType(), False),
    T.StructField("channel", T.StringType(), False),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("tenant_id", T.StringType(), False),
    T.StructField("batch_no", T.LongType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("retry_after", T.StringType(), True),
    T.StructField("latency_ms", T.IntegerType(), False),
    T.StructField("error", T.StringType(), True),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def table_scan(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read a snapshot of a table, by catalog name or by path, with its schema.

    A dotted name without a path separator is looked up in the catalog;
    anything else is read as files of format ``fmt``.
    """
    if "/" not in source and not source.endswith(f".{fmt}") and "." in source:
        return spark.table(source)
    return spark.read.format(fmt).load(source)


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files with a declared schema (nullability is not enforced)."""
    return spark.read.schema(schema).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, MESSAGE_SCHEMA)


def read_activations(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, ACTIVATION_SCHEMA)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, RESPONSE_SCHEMA)


def table_schema(spark: SparkSession, table: DataFrame) -> DataFrame:
    """One row per top-level column: ``(position, column_name, data_type)``.

    Only the schema is read (no rows); ``data_type`` is Spark's SQL type text
    in lower case, for example ``decimal(18,2)`` or ``array<string>``.
    """
    rows = [(i, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(table.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
