"""Distributed numbering against a single-task window, including a hot key of copies."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tenantline.operators.sequence import number_within


def test_matches_row_number_on_hot_key(spark):
    # One key holds most rows, many of them identical copies; a null key too.
    rows = [("hot", i // 7, 0) for i in range(3000)] + [("hot", 5, 0)] * 500 + \
        [(f"k{i % 13}", i, 1) for i in range(400)] + [(None, i, 2) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, a long, b long")
    out = number_within(df, ["k"], [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()],
                        out="pos", partitions=16)
    got = out.groupBy("k").agg(F.count("*").alias("n"), F.countDistinct("pos").alias("d"),
                               F.min("pos").alias("lo"), F.max("pos").alias("hi")).collect()
    for r in got:
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n
    # Positions respect the order.
    w = Window.partitionBy("k").orderBy("pos")
    bad = out.withColumn("prev", F.lag(F.struct("a", "b")).over(w)).where(
        F.col("prev") > F.struct("a", "b"))
    assert bad.count() == 0


def test_empty_keys_number_globally(spark):
    df = spark.range(1000).withColumn("v", (F.col("id") * 7919) % 1000)
    out = number_within(df, [], [F.col("v").desc()], out="pos", partitions=8)
    pairs = out.select("v", "pos").collect()
    assert sorted(p.pos for p in pairs) == list(range(1000))
    assert all(p.v == 999 - p.pos for p in pairs)


def test_row_groups_split_a_hot_tenant(spark):
    from tenantline.operators.batching import tenant_row_groups

    rows = [("hot", i, i % 3, i) for i in range(2500)] + [("cold", i, 0, i) for i in range(7)] + \
        [(None, 1, 1, 1)]
    df = spark.createDataFrame(rows, "tenant_id string, ingested_at long, id long, version long")
    parts = tenant_row_groups(df, part_rows=1000).collect()
    hot = sorted((p for p in parts if p.tenant_id == "hot"), key=lambda p: p.part)
    assert [p.n_rows for p in hot] == [1000, 1000, 500]
    flat = [r.ingested_at for p in hot for r in p.rows]
    assert flat == list(range(2500))
    assert [p.n_rows for p in parts if p.tenant_id == "cold"] == [7]
    assert not [p for p in parts if p.tenant_id is None]
