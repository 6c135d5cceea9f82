"""Each row goes out once, with the first request of its tenant after it landed."""

import json
import random
from collections import defaultdict

import pytest

from tenantline.operators import intake
from tenantline.operators.nearest import next_event
from tenantline.plans import delta, jobs


@pytest.mark.parametrize("partitions", [1, 7])
def test_next_event_equals_a_search(spark, partitions):
    rng = random.Random(4)
    # Half of all rows belong to one key, so it reaches over several ranges.
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", "quiet", None]), rng.choice([*range(60), None]), i) for i in range(800)]
    events = [(k, t, f"{k}{t}") for k in ("hot", "a", "c") for t in rng.sample(range(60), 9)] + [("b", None, "x"), (None, 5, "y")]
    found = next_event(spark.createDataFrame(rows, "key string, time int, pid int"), spark.createDataFrame(events, "key string, at int, event string"),
                       "key", "time", "at", partitions)
    expected = {}
    for k, t, i in rows:
        if k is not None and t is not None:
            later = [e for e in events if e[0] == k and e[1] is not None and e[1] >= t]
            expected[i] = min(later, key=lambda e: e[1])[2] if later else None
    assert {r.pid: r.event and r.event.event for r in found.collect()} == expected
    assert found.count() == len(expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_deltas_equal_a_walk_over_the_requests(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    requests, rows = intake.lookup_requests(jobs.messages(spark, folder)), jobs.businesses(spark, folder)
    by_tenant, arrivals = defaultdict(list), defaultdict(dict)
    for r in rows.select("tenant_id", "ingested_at", "id", "version").collect():
        by_tenant[r.tenant_id].append((r.ingested_at, r.id, -1 if r.version is None else r.version))
    for r in requests.collect():
        arrivals[r.tenant_id][r.requested_at] = min(r.message_id, arrivals[r.tenant_id].get(r.requested_at, r.message_id))
    expected = {}
    for tenant, times in arrivals.items():
        since = None
        for until in sorted(times):
            new = sorted(x for x in by_tenant[tenant] if (since is None or x[0] > since) and x[0] <= until)
            for b in range(0, len(new), 100):
                expected[times[until], b // 100] = (tenant, since, until, [x[1:] for x in new[b:b + 100]])
            since = until
    found = {}
    for r in delta.delta_batches(requests, rows).collect():
        sent = [(x["id"], -1 if x["version"] is None else x["version"]) for x in json.loads(r.payload)]
        assert r.n_rows == len(sent)
        found[r.message_id, r.batch_no] = (r.tenant_id, r.since, r.until, sent)
    assert found == expected
