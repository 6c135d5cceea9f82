"""JSON record encodings on a small made-up row."""

import json

from tenantline.functions.jsonenc import positional_json, record_json


def row(spark):
    return spark.createDataFrame(
        [(1, 'a"b\\c\n', True, None, 1.5, float("nan"))],
        "id long, name string, ok boolean, note string, amount double, ratio double")


def test_record_json_keeps_nulls(spark):
    df = row(spark)
    out = json.loads(df.select(record_json(df).alias("j")).first().j)
    assert out == {"id": 1, "name": 'a"b\\c\n', "ok": True, "note": None, "amount": 1.5,
                   "ratio": "NaN"}


def test_record_json_names_and_sparse(spark):
    df = row(spark)
    named = json.loads(df.select(record_json(df, names=["id", "name"]).alias("j")).first().j)
    assert list(named) == ["id", "name", "f2", "f3", "f4", "f5"]
    sparse = json.loads(df.select(record_json(df, keep_nulls=False).alias("j")).first().j)
    assert "note" not in sparse
    unnamed = json.loads(df.select(record_json(df, names=[None] * 6, keep_nulls=False,
                                               unnamed_prefix="col").alias("j")).first().j)
    assert list(unnamed) == ["col0", "col1", "col2", "col4", "col5"]


def test_positional_json(spark):
    df = row(spark)
    out = json.loads(df.select(positional_json(df).alias("j")).first().j)
    assert out == {"field0": 1, "field1": 'a"b\\c\n', "field2": "true", "field3": "null",
                   "field4": 1.5, "field5": "NaN"}


def test_nested_nulls(spark):
    df = spark.createDataFrame([(1, (None, None), None), (2, None, [None, "a"])],
                               "id long, address struct<a:string,b:string>, tags array<string>")
    got = [(json.loads(r.s), json.loads(r.k)) for r in
           df.select(record_json(df, keep_nulls=False).alias("s"),
                     record_json(df).alias("k")).orderBy("id").collect()]
    assert got[0] == ({"id": 1, "address": {}}, {"id": 1, "address": {"a": None, "b": None},
                                                 "tags": None})
    assert got[1] == ({"id": 2, "tags": [None, "a"]}, {"id": 2, "address": None,
                                                       "tags": [None, "a"]})
