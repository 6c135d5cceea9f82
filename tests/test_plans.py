"""Plan shape: filters and projections reach the Parquet scan; no window gathers a tenant."""

from tenantline.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tenant_filter_is_pushed_down(spark, sf001):
    text = plan_text(jobs.tenant_filter_job(spark, sf001, tenant="t-1"))
    assert "PushedFilters: [IsNotNull(tenant_id), EqualTo(tenant_id,t-1)]" in text


def test_recent_changes_bound_is_pushed_down(spark, sf001):
    text = plan_text(jobs.recent_changes_job(spark, sf001))
    assert "GreaterThanOrEqual(updated_at," in text


def test_projection_prunes_the_scan(spark, sf001):
    text = plan_text(jobs.project_columns_job(spark, sf001))
    assert "ReadSchema: struct<id:bigint,name:string,balance:decimal(18,2),updated_at:timestamp>" \
        in text


def test_batching_never_windows_over_a_tenant(spark, sf001):
    # Positions come from range partitions plus per-partition offsets; nothing
    # is gathered into a single partition.
    text = plan_text(jobs.batch_by_size_job(spark, sf001))
    assert "SinglePartition" not in text


def test_counts_are_combined_map_side(spark, sf001):
    text = plan_text(jobs.tenant_row_counts_job(spark, sf001))
    assert "partial_count" in text
