import pytest

from tenantline.operators import profile, rows


@pytest.mark.parametrize("k", [0, 1, 10, 95, 500])
def test_limit_top_k_ranks_the_first_rows(spark, k):
    data = [(i, (i * 7) % 13 if i % 9 else None) for i in range(95)]
    frame = spark.createDataFrame(data, "id int, score int").repartition(6)
    found = rows.limit_top_k(frame, [("score", True), ("id", False)], k).collect()
    expected = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[:k]
    assert [(r.id, r.score) for r in sorted(found, key=lambda r: r.rank)] == expected
    assert sorted(r.rank for r in found) == list(range(1, len(expected) + 1))


def test_distinct_estimate_counts_the_empty_string(spark):
    frame = spark.createDataFrame([("",), ("a",), ("b",), ("b",), (None,)], "tenant_id string")
    assert profile.approx_distinct(frame, "tenant_id").first().est == 3


def test_top_k_shuffles_only_the_first_rows_of_each_partition(spark, capsys):
    frame = spark.range(60_000).selectExpr("id", "(id * 7919) % 60000 score").repartition(6)
    passed = []
    number = rows.order_by
    rows.order_by = lambda df, keys, out: passed.append(df) or number(df, keys, out)
    try:
        found = rows.limit_top_k(frame, [("score", False)], 5000)
    finally:
        rows.order_by = number
    assert sorted(r.score for r in found.collect()) == list(range(5000))
    assert passed[0].count() == 6 * 5000
    passed[0].explain()
    assert capsys.readouterr().out.count("Exchange") == 1, "only the test's own repartition shuffles"


@pytest.mark.parametrize("days", [0, 3, 2_000_000_000])
def test_any_number_of_days_has_a_cutoff(spark, days):
    frame = spark.sql("select timestamp'2026-06-30 12:00:00' updated_at union all select timestamp'0001-01-02 00:00:00'")
    assert rows.recent_changes(frame, days, "2026-07-01 00:00:00+00:00").count() == {0: 0, 3: 1}.get(days, 2)
