"""Delivered payloads read back, and requests by their delivery."""

import json
import zlib

import pytest
from pyspark.sql import functions as F
from tenantline.plans import delivered


def test_values_survive_the_payload(spark):
    # Made-up values at the edges of what JSON can carry.
    schema = "tenant_id string, amount decimal(18,2), rate double, note string, tags array<string>, place struct<city:string>, at timestamp"
    rows = spark.sql("""select * from values
        ('t', 9007199254740993.01BD, double('NaN'), '', array(), named_struct('city', string(null)), timestamp'2026-01-01 00:00:00.000001Z'),
        ('t', null, double('-Infinity'), 'q"\\\\n\\t é 😀', array(null, ''), null, null),
        ('t', -0.10BD, 1e-320D, null, null, named_struct('city', ''), timestamp'1969-12-31 23:59:59.999999Z')
        as v(tenant_id, amount, rate, note, tags, place, at)""").select(
            *[F.col(f.split()[0]).cast(f.split()[1]) for f in schema.split(", ")])
    from tenantline.functions.jsonenc import json_array, record_json
    batches = rows.select("tenant_id", record_json(rows).alias("json")).groupBy("tenant_id").agg(json_array(F.collect_list("json")).alias("payload")) \
        .withColumn("batch_no", F.lit(0))
    back = delivered.delivered_rows(batches, batches.select("tenant_id", "batch_no", F.lit(True).alias("delivered")), rows.schema)
    assert json.dumps(sorted(map(str, back.collect()))) == json.dumps(sorted(map(str, rows.collect())))
