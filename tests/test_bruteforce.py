"""Jobs against naive re-statements over the sf0.01 and odd tables."""

import json
import os
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from tenantline.plans import clauses, jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _messages(spark, folder):
    return [r.asDict() for r in jobs.messages(spark, folder).collect()]


def _rows(spark, folder, cols=None):
    df = jobs.businesses(spark, folder)
    if cols:
        df = df.select(*cols)
    return [r.asDict() for r in df.collect()]


def _expected_requests(spark, folder):
    firsts = bf.first_copies(_messages(spark, folder))
    out = {}
    for mid, m in firsts.items():
        reason, query = bf.decode(m["body"])
        typ, match = bf.classify(query)
        out[mid] = dict(m, reason=reason, query=query, type=typ, match=match)
    return out


def test_decode_classify_fields(spark, folder):
    exp = _expected_requests(spark, folder)
    dec = {r.message_id: r.query for r in jobs.request_decode_job(spark, folder).collect()}
    assert dec == {k: v["query"] for k, v in exp.items()}
    cls = {r.message_id: r.type for r in jobs.request_classify_job(spark, folder).collect()}
    assert cls == {k: v["type"] for k, v in exp.items()}
    fields = {r.message_id: r for r in jobs.request_fields_job(spark, folder).collect()}
    assert set(fields) == {k for k, v in exp.items() if v["type"]}
    for mid, f in fields.items():
        m = exp[mid]["match"]
        if f.type == "tenant_lookup":
            limit = int(m.group(4)) if m.group(4) and int(m.group(4)) < 2**63 else None
            assert (f.tenant_id, f.select_list, f.order_by, f.row_limit, f.days) == \
                (m.group(2), m.group(1), m.group(3), limit, None)
        else:
            days_text = m.group(2).replace(" ", "").replace("'", "")
            try:
                days = int(days_text)
                days = days if -2**31 <= days < 2**31 else None
            except ValueError:
                days = None
            assert (f.tenant_id, f.select_list, f.days) == (None, m.group(1), days)


def test_rejects_and_outcomes(spark, folder):
    exp = _expected_requests(spark, folder)
    owners = Counter(r["tenant_id"] for r in _rows(spark, folder, ["tenant_id"]))
    rejects = {r.message_id: r.reason for r in jobs.request_rejects_job(spark, folder).collect()}
    want = {}
    for mid, e in exp.items():
        if e["reason"]:
            want[mid] = e["reason"]
        elif e["type"] != "tenant_lookup":
            want[mid] = "unsupported_query"
    assert rejects == want
    outcomes = {r.message_id: r for r in jobs.request_outcomes_job(spark, folder).collect()}
    for mid, e in exp.items():
        o = outcomes[mid]
        if mid in want:
            assert (o.outcome, o.reason, o.n_rows) == ("rejected", want[mid], 0)
        else:
            n = owners.get(e["match"].group(2), 0)
            assert (o.outcome, o.n_rows) == ("answered" if n else "miss", n)


def _lookups(exp):
    return {mid: e for mid, e in exp.items() if e["type"] == "tenant_lookup" and not e["reason"]}


def test_lookup_family(spark, folder):
    exp = _lookups(_expected_requests(spark, folder))
    rows = _rows(spark, folder, ["tenant_id", "ingested_at", "id"])
    by_tenant = defaultdict(list)
    for r in rows:
        if r["tenant_id"] is not None:
            by_tenant[r["tenant_id"]].append(r)
    counts = {r.message_id: r.n_rows for r in jobs.lookup_counts_job(spark, folder).collect()}
    want = {mid: len(by_tenant[e["match"].group(2)]) for mid, e in exp.items()
            if by_tenant.get(e["match"].group(2))}
    assert counts == want
    misses = {r.message_id for r in jobs.lookup_misses_job(spark, folder).collect()}
    assert misses == {mid for mid, e in exp.items() if not by_tenant.get(e["match"].group(2))}
    arrival = Counter(r.message_id for r in jobs.lookup_at_arrival_job(spark, folder).collect())
    want_arrival = Counter()
    for mid, e in exp.items():
        n = sum(1 for r in by_tenant.get(e["match"].group(2), [])
                if r["ingested_at"] <= e["received_at"])
        if n:
            want_arrival[mid] = n
    assert arrival == want_arrival
    near = {(r.message_id, r.tenant_id) for r in jobs.miss_near_matches_job(spark, folder).collect()}
    want_near = set()
    for mid in misses:
        asked = exp[mid]["match"].group(2).strip().lower()
        for t in by_tenant:
            if t.strip(" \t\n\r\f\v").lower() == asked:
                want_near.add((mid, t))
    assert near == want_near


def _key(v):
    """Sort key with null smallest."""
    return (0, 0) if v is None else (1, v)


def test_lookup_with_clauses(spark, folder):
    exp = _lookups(_expected_requests(spark, folder))
    rows = _rows(spark, folder)
    cols = list(jobs.businesses(spark, folder).columns)
    lower = {c.lower(): c for c in cols}
    by_tenant = defaultdict(list)
    for r in rows:
        by_tenant[r["tenant_id"]].append(r)
    want = {}
    for mid, e in exp.items():
        m = e["match"]
        sel = m.group(1).strip()
        names = cols if sel == "*" else [x.strip() for x in sel.split(",")]
        if sel != "*" and not all(n.lower() in lower for n in names):
            continue
        keys = []
        ok = True
        for part in (m.group(3).split(",") if m.group(3) else []):
            bits = part.split()
            if bits[0].lower() not in lower:
                ok = False
            keys.append((lower.get(bits[0].lower()), len(bits) > 1 and bits[1].upper() == "DESC"))
        if not ok:
            continue
        got_rows = list(by_tenant.get(m.group(2), []))
        for name, desc in reversed(keys + [("ingested_at", False), ("id", False),
                                           ("version", False)]):
            got_rows.sort(key=lambda r: _key(r[name]), reverse=desc)
        limit = int(m.group(4)) if m.group(4) else None
        got_rows = got_rows if limit is None else got_rows[:limit]
        want[mid] = [r["id"] for r in got_rows]
    got = defaultdict(list)
    for r in jobs_clauses(spark, folder):
        got[r.message_id].append((r.seq, json.loads(r.json)))
    assert set(got) == {m for m, ids in want.items() if ids}
    for mid, items in got.items():
        items.sort(key=lambda x: x[0])
        assert [s for s, _ in items] == list(range(1, len(items) + 1))
        ids = [o.get("id", o.get("ID")) for _, o in items]
        if all(i is not None for i in ids):
            assert sorted(ids) == sorted(want[mid])


def jobs_clauses(spark, folder):
    return clauses.lookup_with_clauses_job(spark, folder).collect()


def test_lookup_aggregates(spark, folder):
    exp = _lookups(_expected_requests(spark, folder))
    rows = _rows(spark, folder)
    by_tenant = defaultdict(list)
    for r in rows:
        by_tenant[r["tenant_id"]].append(r)
    got = {r.message_id: json.loads(r.json) for r in clauses.lookup_aggregates_job(spark, folder).collect()}
    for mid, obj in got.items():
        m = exp[mid]["match"]
        items = [x.strip() for x in m.group(1).split(",")]
        assert list(obj) == items
        tenant_rows = by_tenant.get(m.group(2), [])
        for item in items:
            if item.upper() == "COUNT(*)":
                assert obj[item] == len(tenant_rows)
    for mid, e in exp.items():
        items = [x.strip() for x in e["match"].group(1).split(",")]
        if items == ["COUNT(*)"] and not (e["match"].group(4) == "0"):
            assert mid in got


def test_receipts_and_schedule(spark, folder):
    batches = {(b.tenant_id, b.batch_no) for b in jobs.tenant_export_batches(spark, folder).collect()}
    script = {}
    for r in jobs.responses(spark, folder).collect():
        script[(r.tenant_id, r.batch_no, r.attempt)] = r.status
    want = {}
    for t, b in batches:
        attempts, status = 0, None
        for a in (1, 2, 3):
            attempts = a
            status = script.get((t, b, a), 200) if (t, b, a) in script else 200
            if status is not None and 200 <= status < 300:
                break
        want[(t, b)] = (attempts, status, status is not None and 200 <= status < 300)
    got = {(r.tenant_id, r.batch_no): (r.attempts, r.status, r.delivered)
           for r in jobs.http_batch_sink_job(spark, folder).collect()}
    assert got == want
    rounds = sorted((r["round"], r.attempted, r.delivered_now, r.pending_after)
                    for r in jobs.delivery_rounds_job(spark, folder).collect())
    pending = len(batches)
    for rnd, attempted, now, after in rounds:
        assert attempted == pending and now + after == attempted
        pending = after
    assert sum(r[2] for r in rounds) == sum(1 for v in want.values() if v[2])


def test_size_or_time_batches(spark, folder):
    exp = _lookups(_expected_requests(spark, folder))
    rows = _rows(spark, folder, ["tenant_id", "ingested_at", "id", "version"])
    by_tenant = defaultdict(list)
    for r in rows:
        by_tenant[r["tenant_id"]].append(r)
    seqs = defaultdict(list)
    for mid, e in sorted(exp.items(), key=lambda kv: (kv[1]["received_at"], kv[0])):
        t = e["match"].group(2)
        for r in sorted(by_tenant.get(t, []), key=lambda r: (r["ingested_at"], r["id"],
                                                             _key(r["version"]))):
            seqs[t].append((e["received_at"], r["id"]))
    want = {}
    for t, seq in seqs.items():
        sizes, first, n = [], None, 0
        for arrival, _ in seq:
            if n and (n == 100 or (arrival - first).total_seconds() >= 1.0):
                sizes.append(n)
                n = 0
            if n == 0:
                first = arrival
            n += 1
        sizes.append(n)
        want[t] = sizes
    got = defaultdict(dict)
    for b in jobs_time(spark, folder):
        got[b.tenant_id][b.batch_no] = b.n_rows
    assert {t: [v[k] for k in sorted(v)] for t, v in got.items()} == want


def jobs_time(spark, folder):
    from tenantline.operators import intake
    from tenantline.streaming.timed import batch_by_size_or_time

    reqs = intake.lookup_requests(jobs.messages(spark, folder))
    return batch_by_size_or_time(reqs, jobs.businesses(spark, folder)).collect()
