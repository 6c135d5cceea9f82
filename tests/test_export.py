"""The export's batches against a plain SQL statement of the same sequence."""

import json
import os

import duckdb
import pyarrow.parquet as pq
from tenantline.sources.tables import read_messages
from tenantline.streaming.timed import plan_cuts


def _inputs(spark, folder):
    msgs = read_messages(spark, os.path.join(folder, "request_messages.parquet"))
    rows = spark.read.parquet(os.path.join(folder, "businesses.parquet"))
    return msgs, rows


def test_size_or_time_cuts():
    import pandas as pd

    def cuts(reqs):
        pdf = pd.DataFrame(reqs, columns=["message_id", "arrival_us", "c"])
        pdf.insert(0, "tenant_id", "t")
        return plan_cuts(pdf, 100, 1_000_000)

    def sizes(reqs):
        plan = cuts(reqs)
        out = {}
        for (_, msg, k, cont, fill, nxt), (_, _, c) in zip(plan.itertuples(index=False), reqs):
            for r in range(c):
                b = cont if r < k else nxt + (r - k) // 100
                out[b] = out.get(b, 0) + 1
        return [out[b] for b in sorted(out)]

    assert sizes([("a", 0, 99)]) == [99]
    assert sizes([("a", 0, 100)]) == [100]
    assert sizes([("a", 0, 250)]) == [100, 100, 50]
    assert sizes([("a", 0, 60), ("b", 500_000, 60)]) == [100, 20]
    assert sizes([("a", 0, 60), ("b", 1_000_000, 60)]) == [60, 60]


def test_many_tenants_are_walked_in_one_pass(spark):
    """Cuts in one pass over all tenants' requests, going on from the state they left, are those of each tenant alone."""
    from tenantline.streaming.timed import walked_requests

    reqs = spark.range(3000).selectExpr("concat('t', id % 500) tenant_id", "concat('m', id) message_id",
                                        "timestamp_micros(id * 1000) requested_at", "id % 70 + 1 c")
    alone = {r[0]: r for _, group in reqs.selectExpr("tenant_id", "message_id", "unix_micros(requested_at) arrival_us", "c")
             .toPandas().groupby("tenant_id") for r in plan_cuts(group, 100, 1_000_000).drop(columns="tenant_id").itertuples(index=False, name=None)}
    early, late = reqs.where("requested_at < timestamp_seconds(1)"), reqs.where("requested_at >= timestamp_seconds(1)")
    first = walked_requests(early, None, "tenant_id", 100, 1_000_000).collect()
    state = spark.createDataFrame([(r.tenant_id, r.end_batch, r.end_first, r.end_fill) for r in first if r.message_id is None],
                                  "tenant_id string, batch_no long, first_us long, fill long")
    second = walked_requests(late, state, "tenant_id", 100, 1_000_000).collect()
    assert len(state.collect()) == 500
    assert {r.message_id: tuple(r)[1:6] for r in first + second if r.message_id} == alone
