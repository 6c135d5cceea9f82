"""More jobs against naive re-statements over the sf0.01 and odd tables."""

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from tenantline.plans import clauses, jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(spark, folder):
    return [r.asDict(recursive=True) for r in jobs.businesses(spark, folder).collect()]


def _same(stored, parsed):
    """A stored value equals its parsed JSON value (instants, exact decimals, NaN)."""
    if stored is None:
        return parsed is None
    if isinstance(stored, bool):
        return parsed is stored
    if isinstance(stored, float):
        if math.isnan(stored):
            return parsed == "NaN"
        return isinstance(parsed, (int, float)) and float(parsed) == stored
    if isinstance(stored, decimal.Decimal):
        return decimal.Decimal(str(parsed)) == stored
    if isinstance(stored, dt.datetime):
        text = parsed.replace("Z", "+00:00")
        return dt.datetime.fromisoformat(text) == stored.replace(tzinfo=stored.tzinfo or
                                                                 dt.timezone.utc)
    if isinstance(stored, dict):
        return isinstance(parsed, dict) and list(parsed) == list(stored) and all(
            _same(stored[k], parsed[k]) for k in stored)
    if isinstance(stored, list):
        return isinstance(parsed, list) and len(parsed) == len(stored) and all(
            _same(a, b) for a, b in zip(stored, parsed))
    return stored == parsed


def test_json_records_round_trip(spark, folder):
    rows = jobs.businesses(spark, folder)
    cols = rows.columns
    pairs = rows.select(jobs.record_json(rows).alias("j"), *cols).collect()
    for p in pairs:
        d = p.asDict(recursive=True)
        obj = json.loads(d.pop("j"))
        assert list(obj) == cols
        for c in cols:
            assert _same(d[c], obj[c]), (c, d[c], obj[c])


def test_sparse_and_positional(spark, folder):
    rows = jobs.businesses(spark, folder)
    cols = rows.columns
    sparse = {}
    for r in jobs.json_records_sparse_job(spark, folder).collect():
        sparse.setdefault(r.id, []).append(json.loads(r.json))
    positional = {}
    for r in jobs.json_records_positional_job(spark, folder).collect():
        positional.setdefault(r.id, []).append(json.loads(r.json))
    def positional_ok(d, o):
        if list(o) != [f"field{i}" for i in range(len(cols))]:
            return False
        for i, c in enumerate(cols):
            v = o[f"field{i}"]
            if d[c] is None:
                ok = v == "null"
            elif isinstance(d[c], bool):
                ok = v == str(d[c]).lower()
            elif isinstance(d[c], (int, decimal.Decimal)):
                ok = not isinstance(v, str) and decimal.Decimal(str(v)) == d[c]
            else:
                ok = isinstance(v, (str, float, int))
            if not ok:
                return False
        return True

    for d in _rows(spark, folder):
        assert any(list(o) == [c for c in cols if d[c] is not None] for o in sparse[d["id"]])
        assert any(positional_ok(d, o) for o in positional[d["id"]])


def test_array_payload_order(spark, folder):
    rows = [r for r in _rows(spark, folder) if r["tenant_id"] is not None]
    groups = defaultdict(list)
    for r in rows:
        groups[(r["tenant_id"], r["ingested_at"].date())].append(r)
    got = {(r.tenant_id, r.day): r for r in jobs.json_array_payload_job(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, members in groups.items():
        payload = json.loads(got[key].payload)
        assert got[key].n_rows == len(payload) == len(members)
        order = [(o["ingested_at"], o["id"], o["version"] is not None, o["version"] or 0)
                 for o in payload]
        parsed = [(dt.datetime.fromisoformat(a.replace("Z", "+00:00")), b, c, d)
                  for a, b, c, d in order]
        assert parsed == sorted(parsed)


def test_profiles_and_estimates(spark, folder):
    rows = _rows(spark, folder)
    n = len(rows)
    counts = Counter(r["tenant_id"] for r in rows if r["tenant_id"] is not None)
    hot = {r.tenant_id: r for r in jobs.approx_hot_tenants_job(spark, folder).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in hot
        if c < 0.005 * n:
            assert t not in hot
    for t, r in hot.items():
        assert counts[t] - 0.01 * n <= r.est_rows <= counts[t] + 0.01 * n
    est = jobs.approx_distinct_tenants_job(spark, folder).first()
    exp = {mid: e for mid, e in _lookups(spark, folder).items()}
    asked = len({e["match"].group(2) for e in exp.values()})
    for got, true in ((est.requested_est, asked), (est.owning_est, len(counts))):
        assert got == true if true < 100 else abs(got - true) <= 0.05 * true
    values = sorted(counts.get(e["match"].group(2), 0) for e in exp.values())
    q = jobs.lookup_fanout_quantiles_job(spark, folder).first()
    assert q.requests == len(values) and q.max == max(values) and q.total == sum(values)
    for name, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert getattr(q, name) == values[math.ceil(frac * len(values)) - 1]
    a = jobs.approx_lookup_fanout_quantiles_job(spark, folder).first()
    assert a.requests == len(values) and a.max == max(values)
    for name, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        v = getattr(a, name)
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * len(values) <= frac * len(values) <= hi + 0.01 * len(values)


def _lookups(spark, folder):
    firsts = bf.first_copies([r.asDict() for r in jobs.messages(spark, folder).collect()])
    out = {}
    for mid, m in firsts.items():
        reason, query = bf.decode(m["body"])
        typ, match = bf.classify(query)
        if not reason and typ == "tenant_lookup":
            out[mid] = dict(m, match=match)
    return out


def test_reports(spark, folder):
    msgs = [r.asDict() for r in jobs.messages(spark, folder).collect()]
    firsts = bf.first_copies(msgs)
    lag = defaultdict(list)
    for m in firsts.values():
        lag[m["sent_at"].date()].append((m["received_at"] - m["sent_at"]).total_seconds())
    got = {r.day: r for r in jobs.queue_lag_daily_job(spark, folder).collect()}
    assert set(got) == set(lag)
    for day, lags in lag.items():
        assert got[day].messages == len(lags)
        assert abs(got[day].max_lag_s - max(lags)) < 1e-6
        assert got[day].late == sum(1 for x in lags if x > 60)
    rows = _rows(spark, folder)
    owned = Counter(r["tenant_id"] for r in rows)
    exp = _lookups(spark, folder)
    per = defaultdict(list)
    for mid, e in exp.items():
        per[e["match"].group(2)].append(e["received_at"])
    got = {r.tenant_id: r for r in jobs.requests_per_tenant_job(spark, folder).collect()}
    assert set(got) == set(per)
    for t, times in per.items():
        r = got[t]
        assert (r.requests, r.first_arrival, r.last_arrival, r.owned_rows) == \
            (len(times), min(times), max(times), owned.get(t, 0))
    daily = jobs.export_volume_daily_job(spark, folder).collect()
    assert sum(d.messages for d in daily) == len(firsts)
    assert all(d.answered + d.misses + d.rejected == d.messages for d in daily)
    assert sum(d.rows for d in daily) == sum(owned.get(e["match"].group(2), 0)
                                             for e in exp.values())


def test_batch_plans(spark, folder):
    batches = jobs.tenant_export_batches(spark, folder).collect()
    plan = {r.tenant_id: r for r in jobs.tenant_batch_plan_job(spark, folder).collect()}
    per = defaultdict(list)
    for b in batches:
        per[b.tenant_id].append(b)
    assert set(plan) == set(per)
    for t, bs in per.items():
        p = plan[t]
        last = max(bs, key=lambda b: b.batch_no)
        assert (p.rows, p.batches, p.last_batch_rows) == (sum(b.n_rows for b in bs), len(bs),
                                                          last.n_rows)
        assert p.rows == 100 * (p.batches - 1) + p.last_batch_rows
        assert p.full_batches in (p.batches, p.batches - 1)
    per_request = jobs.batch_per_request_job(spark, folder).collect()
    ids_a, ids_b = Counter(), Counter()
    for b in batches:
        ids_a.update((b.tenant_id, o["id"]) for o in json.loads(b.payload))
    for b in per_request:
        assert 1 <= b.n_rows <= 100
        ids_b.update((b.tenant_id, o["id"]) for o in json.loads(b.payload))
    assert ids_a == ids_b


def test_schedule_and_headers(spark, folder):
    script = {}
    for r in jobs.responses(spark, folder).collect():
        script[(r.tenant_id, r.batch_no, r.attempt)] = (r.status, r.retry_after)
    for r in jobs.retry_schedule_job(spark, folder).collect():
        status, header = script.get((r.tenant_id, r.batch_no, r.attempt), (200, None))
        assert r.status == status
        if status is not None and 200 <= status < 300 or r.attempt == 3:
            assert r.wait_ms is None
        elif status == 429:
            h = (header or "").strip()
            if h.isdigit():
                assert r.wait_ms == int(h) * 1000
            elif header and header.strip()[:3].isalpha() and "GMT" in header:
                assert 0 <= r.wait_ms <= 60000
            else:
                assert r.wait_ms == 2000 * r.attempt
        else:
            assert r.wait_ms == 1000 * r.attempt
    for r in jobs.retry_after_parse_job(spark, folder).collect():
        h = r.raw.strip()
        assert r.delay_s == (int(h) if h.isdigit() and int(h) < 2**31 else None)
        if r.retry_at is not None:
            assert "GMT" in r.raw


def test_aggregate_values(spark, folder):
    exp = _lookups(spark, folder)
    rows = _rows(spark, folder)
    by_tenant = defaultdict(list)
    for r in rows:
        by_tenant[r["tenant_id"]].append(r)
    for r in clauses.lookup_aggregates_job(spark, folder).collect():
        m = exp[r.message_id]["match"]
        obj = json.loads(r.json)
        members = by_tenant.get(m.group(2), [])
        for item, value in obj.items():
            func, arg = item.split("(", 1)
            arg = arg.rstrip(")").strip().lower()
            vals = [x[arg] for x in members] if arg != "*" else members
            present = [v for v in vals if v is not None]
            if func.upper() == "COUNT":
                assert value == len(present)
            elif func.upper() in ("MIN", "MAX") and present and not isinstance(present[0], dict):
                want = (min if func.upper() == "MIN" else max)(present)
                assert _same(want, value)
            elif func.upper() == "SUM" and present:
                assert abs(float(value) - float(sum(present))) < 1e-6 * max(1, abs(float(value)))


def test_key_variants(spark, folder):
    rows = _rows(spark, folder)
    counts = Counter(r["tenant_id"] for r in rows if r["tenant_id"] is not None)

    def normal(k):
        return k.strip(" \t\n\r\f\v").lower().replace("_", "-")

    groups = defaultdict(list)
    for k in counts:
        groups[normal(k)].append(k)
    want = {(normal(k), k, counts[k], len(groups[normal(k)])) for k in counts
            if len(groups[normal(k)]) > 1}
    got = {(r.normal_key, r.tenant_id, r.rows, r.variants)
           for r in jobs.tenant_key_variants_job(spark, folder).collect()}
    assert got == want
