"""Jobs against their plain-SQL statements, run on a separate SQL engine."""

import decimal
import math

import duckdb
import pytest

from tenantline.plans import jobs, sql_checks

CASES = [
    ("TABLE_SCAN", jobs.table_scan_job),
    ("KEYED_ROWS", jobs.keyed_rows_job),
    ("TENANT_FILTER_MOST_FREQUENT", jobs.tenant_filter_job),
    ("PROJECT_COLUMNS", jobs.project_columns_job),
    ("RECENT_CHANGES_7D", jobs.recent_changes_job),
    ("LATE_ROWS_1H", jobs.late_rows_job),
    ("RECENT_CHANGE_COUNTS_7D", jobs.recent_change_counts_job),
    ("MESSAGE_REDELIVERIES", jobs.message_redeliveries_job),
    ("TENANT_ROW_COUNTS", jobs.tenant_row_counts_job),
    ("HOT_TENANTS_1PCT", jobs.hot_tenants_job),
    ("TENANT_FIRST_ACTIVATION", jobs.tenant_first_activation_job),
    ("ACTIVE_TENANT_FILTER", jobs.active_tenant_filter_job),
    ("ACTIVATION_REPLAY", jobs.activation_replay_job),
    ("BATCH_BY_SIZE_100", jobs.batch_by_size_job),
    ("LATEST_RECORDS", jobs.latest_records_job),
]


def norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if hasattr(v, "timestamp") and not isinstance(v, (int, float)):
        return v.timestamp()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def keyset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job", CASES)
def test_job_matches_sql(spark, data_dir, name, job):
    import os
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["businesses", "request_messages", "tenant_activations", "delivery_responses"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = con.execute(getattr(sql_checks, name)).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert len(got) == len(expected)
    assert keyset(got) == keyset(expected)
