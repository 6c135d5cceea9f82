"""Rows sorted by text stand in the same order as rows sorted by value."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenantline.functions.sortkeys import ordering, sort_text

VALUES = {
    "string": ["", "a", "ab", "b", "a\0", "a\0b", "é", "漢", "🙂", "A ", " ", None],
    "int": [0, 1, -1, 15, 16, 255, -256, 2**31 - 1, -2**31, None],
    "bigint": [0, 2**63 - 1, -2**63, 10, 9, None],
    "double": [0.0, 1.0, -1.0, 1.5, 1e-300, 5e-324, -5e-324, 1e300, float("inf"), float("-inf"), float("nan"), 0.1, 0.1 + 2**-56, 123456789.125, None],
    "decimal(18,2)": [Decimal(x) for x in ("0", "-0.01", "0.01", "1.10", "-1.10", "-1", "9999999999999999.99", "-9999999999999999.99")] + [None],
    "decimal(38,2)": [Decimal(x) for x in ("0", "-0.01", "999999999999999999999999999999999999.99", "-5000000000000000000000.5", "5e30")] + [None],
    "boolean": [True, False, None],
    "date": [dt.date(1969, 12, 31), dt.date(2026, 1, 1), dt.date(1, 1, 1), None],
    "timestamp": [dt.datetime(2026, 1, 1, 0, 0, 0, 1), dt.datetime(2026, 1, 1), dt.datetime(1950, 1, 1), None],
    "array<string>": [[], ["a"], ["a", "b"], ["ab"], [None], ["a", None], None],
    "struct<x:int,y:string>": [(1, "b"), (1, None), (None, "z"), (0, "zz"), None],
}


@pytest.mark.parametrize("kind", VALUES)
def test_text_order_is_value_order(spark, kind):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES[kind])], f"id int, v {kind}").coalesce(1)
    for way, order in (("1+", F.col("v").asc_nulls_first()), ("1-", F.col("v").desc_nulls_last())):
        by_text = [r.id for r in frame.orderBy(sort_text(F.lit(way), frame), "id").collect()]
        assert by_text == [r.id for r in frame.orderBy(order, "id").collect()]


def test_orderings(spark):
    texts = [None, "b", " A  desc ", "a ASC,b Desc", "c", "a b", ""]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    found = [r.o for r in frame.select("id", ordering(F.col("t"), ["A", "b"]).alias("o")).orderBy("id").collect()]
    assert found == ["", "1+", "0-", "0+,1-", None, None, None]
