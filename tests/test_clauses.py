"""Clause-honouring answers: order, limits and recent-changes windows, checked naively."""

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest

import bruteforce as bf
from tenantline.plans import clauses, jobs

FOLDERS = ["sf0.01", "odd"]
AS_OF = dt.datetime(2026, 7, 1)  # collected timestamps are naive UTC


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _parse(v):
    if isinstance(v, str) and re.match(r"\d{4}-\d\d-\d\dT", v):
        parsed = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(obj, keys):
    out = []
    for name, desc in keys:
        v = _parse(obj[name])
        present = v is not None
        if isinstance(v, str) and name in ("balance",):
            v = float(v)
        out.append((present, v, desc))
    return out


def _ordered(objs, keys):
    """True if consecutive objects never go against the stated directions."""
    for a, b in zip(objs, objs[1:]):
        for (pa, va, desc), (pb, vb, _) in zip(_sort_key(a, keys), _sort_key(b, keys)):
            ka, kb = ((0, 0) if not pa else (1, va)), ((0, 0) if not pb else (1, vb))
            if ka == kb:
                continue
            if (ka < kb) == desc:
                return False
            break
    return True


def test_recent_changes_answers(spark, folder):
    rows = [r.asDict(recursive=True) for r in jobs.businesses(spark, folder).collect()]
    firsts = bf.first_copies([r.asDict() for r in jobs.messages(spark, folder).collect()])
    cols = jobs.businesses(spark, folder).columns
    lower = {c.lower(): c for c in cols}
    want = {}
    for mid, m in firsts.items():
        reason, query = bf.decode(m["body"])
        typ, match = bf.classify(query)
        if reason or typ != "recent_changes" or match.group(1).strip() != "*":
            continue
        try:
            days = int(match.group(2).replace(" ", "").replace("'", ""))
        except ValueError:
            continue
        tail = match.group(4).strip()
        t = re.fullmatch(r"(?:ORDER\s+BY\s+(.+?))?(?:\s*LIMIT\s+([0-9]+))?", tail,
                         re.IGNORECASE | re.DOTALL)
        if not t:
            continue
        keys = []
        for part in (t.group(1).split(",") if t.group(1) else []):
            bits = part.split()
            if bits[0].lower() not in lower:
                keys = None
                break
            keys.append((lower[bits[0].lower()], len(bits) > 1 and bits[1].upper() == "DESC"))
        if keys is None:
            continue
        cut = AS_OF - dt.timedelta(days=days)
        n = sum(1 for r in rows if r["updated_at"] is not None and r["updated_at"] >= cut)
        limit = int(t.group(2)) if t.group(2) else None
        want[mid] = (min(n, limit) if limit is not None else n, keys, cut)
    got = defaultdict(list)
    for r in clauses.recent_changes_answers_job(spark, folder).collect():
        got[r.message_id].append((r.seq, json.loads(r.json)))
    assert {m for m, (n, _, _) in want.items() if n} == set(got)
    for mid, items in got.items():
        items.sort(key=lambda x: x[0])
        n, keys, cut = want[mid]
        assert [s for s, _ in items] == list(range(1, n + 1))
        objs = [o for _, o in items]
        assert all(_parse(o["updated_at"]) >= cut for o in objs)
        assert _ordered(objs, keys + [("ingested_at", False), ("id", False)])


def test_lookup_with_clauses_order(spark, folder):
    firsts = bf.first_copies([r.asDict() for r in jobs.messages(spark, folder).collect()])
    specs = {}
    for mid, m in firsts.items():
        reason, query = bf.decode(m["body"])
        typ, match = bf.classify(query)
        if not reason and typ == "tenant_lookup":
            keys = []
            for part in (match.group(3).split(",") if match.group(3) else []):
                bits = part.split()
                keys.append((bits[0], len(bits) > 1 and bits[1].upper() == "DESC"))
            specs[mid] = keys
    got = defaultdict(list)
    for r in clauses.lookup_with_clauses_job(spark, folder).collect():
        got[r.message_id].append((r.seq, json.loads(r.json)))
    for mid, items in got.items():
        items.sort(key=lambda x: x[0])
        objs = [o for _, o in items]
        keys = specs[mid]
        lowered = [{k.lower(): v for k, v in o.items()} for o in objs]
        assert _ordered(lowered, [(k.lower(), d) for k, d in keys])


def test_sql_query_over_a_stream(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    static = jobs.businesses(spark, folder)
    stream = spark.readStream.schema(static.schema).parquet(os.path.join(folder,
                                                                         "businesses.parquet"))
    out = clauses.sql_query(spark, "SELECT tenant_id, id FROM businesses WHERE id IS NOT NULL",
                            {"businesses": stream})
    assert out.isStreaming
    assert not clauses.sql_query_job(spark, folder).isStreaming


def test_every_admitted_request_has_one_outcome(spark, folder, tmp_path):
    rows = jobs.businesses(spark, folder)
    tenant = rows.where("tenant_id rlike '^[A-Za-z0-9-]+$'").first().tenant_id
    owned = rows.where(rows.tenant_id == tenant).count()
    recent = "SELECT * FROM bronze.businesses WHERE (updated_at >= CURRENT_TIMESTAMP - INTERVAL '%s' DAY ) %s;"
    lookup = "SELECT %s FROM bronze.businesses WHERE tenant_id = '" + tenant + "'%s"
    # Requests made up for the test, with the outcome and row count of each.
    cases = [(lookup % ("*", ""), "answered", owned), (lookup % ("COUNT(*)", " ORDER BY nope"), "answered", 1),
             (lookup % ("SUM(id)", ""), "answered", 1), (lookup % ("SUM(name)", ""), "rejected", 0),
             (lookup % ("MAX(*)", ""), "rejected", 0), (lookup % ("id", " ORDER BY nope"), "rejected", 0),
             (lookup % ("nope", ""), "rejected", 0), (lookup % ("*", " LIMIT 0"), "empty", 0),
             (recent % (9999, "LIMIT 3"), "answered", 3), (recent % (9999, "ORDER BY name desc LIMIT 2"), "answered", 2),
             (recent % (9999, "ORDER BY nope"), "rejected", 0), (recent % (9999, "ORDER BY nameLIMIT 5"), "rejected", 0),
             (recent % ("x", ""), "rejected", 0)]
    at = dt.datetime(2026, 6, 1)
    messages = spark.createDataFrame([(str(i), json.dumps({"query": q}), at, at, 1) for i, (q, _, _) in enumerate(cases)],
                                     jobs.messages(spark, folder).schema)
    out = clauses.run_request_outcomes(messages, rows, str(tmp_path / "rejects")).collect()
    assert sorted((int(r.message_id), r.outcome, r.n_rows) for r in out) == [(i, o, n) for i, (_, o, n) in enumerate(cases)]
    assert spark.read.parquet(str(tmp_path / "rejects")).where("reason is null").count() == 0


def test_unreachable_rows(spark):
    from tenantline.operators.rows import unreachable_rows

    keys = [None, "", " a", "a_b", "é", "a\n", "a-1", "A", "a-1"]
    rows = spark.createDataFrame([(i, k, 1, AS_OF) for i, k in enumerate(keys)], "id long, tenant_id string, version int, ingested_at timestamp")
    assert {r.id: r.reason for r in unreachable_rows(rows).collect()} == {0: "no_tenant"} | dict.fromkeys(range(1, 6), "invalid_key")


def test_run_requests_rejects_bad_clauses_only(spark, folder):
    from tenantline.operators import intake

    fields = {r.message_id: r for r in intake.request_fields(jobs.messages(spark, folder)).collect()}
    out = clauses.run_requests_job(spark, folder).collect()
    kinds = defaultdict(set)
    for r in out:
        kinds[r.message_id].add(r.kind)
    for mid, ks in kinds.items():
        assert len(ks) == 1  # a request is either answered one way or rejected
    for r in out:
        if r.kind == "rejected":
            f = fields[r.message_id]
            reason = json.loads(r.json)["reason"]
            if f.select_list.strip().lower() == "nope":
                assert reason == "unknown_column"
            assert reason in ("unknown_column", "unsupported_clause")
    answered = {r.message_id for r in out if r.kind == "rows"}
    plain = {mid for mid, f in fields.items() if f.type == "tenant_lookup"
             and f.select_list.strip() == "*" and f.order_by is None}
    assert answered <= set(fields) and answered & plain


# Messages and rows made up for the test.
def _small(spark, queries):
    at = dt.datetime(2026, 6, 1)
    rows = spark.createDataFrame([(i, "t1", i % 7, 1, at, at) for i in range(40)],
                                 "id long, tenant_id string, score int, version int, updated_at timestamp, ingested_at timestamp")
    messages = [(f"m{i:03d}", json.dumps({"query": q}), at, at, 1) for i, q in enumerate(queries)]
    return spark.createDataFrame(messages, "message_id string, body string, sent_at timestamp, received_at timestamp, receive_count int"), rows


def test_a_hopeless_request_leaves_the_others_their_answers(spark):
    recent = "SELECT * FROM bronze.businesses WHERE (updated_at >= CURRENT_TIMESTAMP - INTERVAL '{}' DAY ) {};"
    lookup = "SELECT {} FROM bronze.businesses WHERE tenant_id = 't1' {}"
    messages, rows = _small(spark, [
        recent.format(2_000_000_000, ""), recent.format(60, "ORDER BY score DESC LIMIT 5"), recent.format(3, ""), recent.format(60, "LIMIT 0"),
        lookup.format("*", ""), lookup.format("id", "ORDER BY score LIMIT 3"), lookup.format("nope", ""), lookup.format("Count(*), max(ID)", ""),
        lookup.format("SUM(tenant_id)", ""), lookup.format("id", "ORDER BY nope")])
    found = defaultdict(list)
    for r in clauses.run_requests(messages, rows).collect():
        found[r.message_id].append((r.seq, r.kind, json.loads(r.json)))
    answers = {m: len(a) for m, a in found.items() if a[0][1] != "rejected"}
    assert answers == {"m000": 40, "m001": 5, "m004": 40, "m005": 3, "m007": 1}
    assert [x[2]["id"] for x in sorted(found["m005"], key=lambda x: x[0])] == [0, 7, 14]
    assert found["m007"][0][2] == {"Count(*)": 40, "max(ID)": 39}
    assert {m for m, a in found.items() if a[0][1] == "rejected"} == {"m006", "m008", "m009"}


def test_orderings_share_one_pass(spark, capsys):
    """Neither jobs nor pairings of all rows grow with what requests ask for."""
    from tenantline.operators import intake

    def jobs_for(n):
        queries = [f"SELECT * FROM bronze.businesses WHERE tenant_id = 't1' ORDER BY {', '.join(['score', 'id DESC', 'version'][:1 + i % 3])} LIMIT {i}"
                   for i in range(n)]
        queries += [f"SELECT * FROM bronze.businesses WHERE (updated_at >= CURRENT_TIMESTAMP - INTERVAL '{30 + i}' DAY ) ORDER BY score;"
                    for i in range(n)]
        messages, rows = _small(spark, queries)
        fields = intake.request_fields(messages).persist()
        fields.count()
        spark.sparkContext.setJobGroup(f"orderings-{n}", "counted")
        answers = [clauses.lookup_with_clauses(fields.where("type = 'tenant_lookup'"), rows), clauses.recent_changes_answers(fields, rows)]
        spark.sparkContext.setJobGroup("rest", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"orderings-{n}")), answers

    few, many = jobs_for(1), jobs_for(12)
    assert few[0] == many[0] > 0
    for answer in many[1]:
        answer.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_rows_beyond_every_limit_do_not_meet_requests(spark):
    requests = spark.createDataFrame([("a", "x", 3), ("a", "x", 5), ("a", "y", 3), ("a", "y", None), ("b", "x", 0)],
                                     "tenant_id string, _tl_order string, row_limit long")
    most = {(r.tenant_id, r._tl_order): r._tl_most for r in clauses._orderings(requests, ["tenant_id", "_tl_order"]).collect()}
    assert most == {("a", "x"): 5, ("a", "y"): 2**63 - 1, ("b", "x"): 0}
