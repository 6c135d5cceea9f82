"""The clustered copy of the tenant table: same rows, few files per tenant, lookups that read only those."""

import math
from collections import Counter

import pytest

from tenantline.plans import jobs
from tenantline.sources import clustered


@pytest.mark.parametrize("file_rows", [1000, 137])
def test_layout_and_lookup(spark, sf0001, tmp_path, file_rows):
    rows, folder = jobs.businesses(spark, sf0001), str(tmp_path / "table")
    report = clustered.write_clustered(rows, folder, file_rows=file_rows).collect()
    total = rows.count()
    written = spark.read.parquet(f"{folder}/data")
    assert written.schema == rows.schema and written.count() == total
    assert written.exceptAll(rows).isEmpty() and rows.exceptAll(written).isEmpty()
    index = spark.read.parquet(f"{folder}/index").collect()
    assert len(index) == math.ceil(total / file_rows) and max(r["rows"] for r in index) <= file_rows
    counts = Counter(r.tenant_id for r in rows.select("tenant_id").collect())
    assert {r.tenant_id: r["rows"] for r in report} == counts
    assert all(r.files <= 2 + r["rows"] / file_rows for r in report)
    for tenant in [counts.most_common(1)[0][0], min(t for t in counts if t), "nobody"]:
        found = clustered.clustered_lookup(spark, folder, tenant)
        assert found.count() == counts[tenant]
        expected = next((r.files for r in report if r.tenant_id == tenant), 0)
        assert len(clustered.clustered_files(spark, folder, tenant)) <= max(1, expected)
        assert len(found.inputFiles()) <= max(len(index), 1) and (tenant == "nobody" or len(found.inputFiles()) == expected)


def test_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([], "tenant_id string, id long")
    assert clustered.write_clustered(rows, str(tmp_path / "table")).count() == 0
    assert clustered.clustered_lookup(spark, str(tmp_path / "table"), "a").count() == 0
