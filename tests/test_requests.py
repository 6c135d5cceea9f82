"""Request decoding and classification on a small corpus of made-up queue messages."""

from pyspark.sql import functions as F

from tenantline.operators import intake

T = "bronze.businesses"
W = f"FROM {T} WHERE tenant_id = 't-7'"
R = f"SELECT * FROM {T} WHERE (updated_at >= CURRENT_TIMESTAMP - INTERVAL '7' DAY"


def q(text):
    import json
    return json.dumps({"query": text})


# (body, type, reason, tenant_id, select_list, order_by, row_limit, days)
CASES = [
    (q(f"SELECT * {W}"), "tenant_lookup", None, "t-7", "*", None, None, None),
    (q(f"\t\n SELECT * {W} \n"), "tenant_lookup", None, "t-7", "*", None, None, None),
    (q(f"select id, name from {T} where TENANT_ID='T-7';"), "tenant_lookup", None, "T-7",
     "id, name", None, None, None),
    (q(f"SELECT id,balance {W} ORDER BY balance DESC, id LIMIT 5;"), "tenant_lookup", None,
     "t-7", "id,balance", "balance DESC, id", 5, None),
    (q(f"SELECT * {W} LIMIT 0"), "tenant_lookup", None, "t-7", "*", None, 0, None),
    (q(f"SELECT COUNT(*) {W}"), "tenant_lookup", None, "t-7", "COUNT(*)", None, None, None),
    (q(f"SELECT * {W} LIMIT 99999999999999999999"), "tenant_lookup", None, "t-7", "*", None,
     None, None),
    (q(f"SELECT id AS x {W}"), None, "unsupported_query", None, None, None, None, None),
    (q(f"SELECT * {W} AND name = 'click'"), None, "unsupported_query", None, None, None, None,
     None),
    (q(f"SELECT * FROM {T} WHERE tenant_id = 't_7'"), None, "unsupported_query", None, None,
     None, None, None),
    (q(f"DELETE {W}"), None, "unsupported_query", None, None, None, None, None),
    (q(f"{R} ) ORDER BY updated_at DESC LIMIT 10;"), "recent_changes", "unsupported_query", None,
     "*", None, None, 7),
    (q(f"{R}) ORDER BY updated_at DESC LIMIT 10"), None, "unsupported_query", None, None, None,
     None, None),
    ("not json", None, "malformed_json", None, None, None, None, None),
    ("{}", None, "missing_query", None, None, None, None, None),
    ('{"query": 5}', None, "missing_query", None, None, None, None, None),
    ('{"query": null}', None, "missing_query", None, None, None, None, None),
    ("{'query': 'SELECT 1'}", None, "malformed_json", None, None, None, None, None),
    (f'{{"query": "SELECT * {W}", "query": "x"}}'.replace("'", "\\u0027"), None,
     "malformed_json", None, None, None, None, None),
    (q(f"SELECT * {W}") + " trailing", None, "malformed_json", None, None, None, None, None),
    ("", None, "malformed_json", None, None, None, None, None),
    ('{"query": "   "}', None, "unsupported_query", None, None, None, None, None),
    ("[1]", None, "malformed_json", None, None, None, None, None),
]


def messages(spark):
    rows = [(f"m{i:02d}", body, "2026-01-01 00:00:00", "2026-01-01 00:00:01", 1)
            for i, (body, *_) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "message_id string, body string, sent_at string, "
                                     "received_at string, receive_count int")
    return df.select("message_id", "body", F.col("sent_at").cast("timestamp"),
                     F.col("received_at").cast("timestamp"), "receive_count")


def test_classification_and_reasons(spark):
    got = {r.message_id: r for r in intake.classified(messages(spark)).collect()}
    for i, (body, typ, reason, *_rest) in enumerate(CASES):
        row = got[f"m{i:02d}"]
        assert row.type == typ, (body, row.type)
        assert row.reason == reason, (body, row.reason)


def test_fields(spark):
    got = {r.message_id: r for r in intake.request_fields(messages(spark)).collect()}
    for i, (body, typ, _reason, tenant, select, order, limit, days) in enumerate(CASES):
        mid = f"m{i:02d}"
        if typ is None:
            assert mid not in got
            continue
        row = got[mid]
        assert (row.tenant_id, row.select_list, row.order_by, row.row_limit, row.days) == \
            (tenant, select, order, limit, days), body


def test_first_copy_wins(spark):
    rows = [("a", "x", "2026-01-01 00:00:00", "2026-01-01 00:00:05", 2),
            ("a", "x", "2026-01-01 00:00:00", "2026-01-01 00:00:01", 1),
            ("a", "x", "2026-01-01 00:00:00", "2026-01-01 00:00:01", 1)]
    df = spark.createDataFrame(rows, "message_id string, body string, sent_at string, "
                                     "received_at string, receive_count int")
    df = df.select("message_id", "body", F.col("sent_at").cast("timestamp"),
                   F.col("received_at").cast("timestamp"), "receive_count")
    out = intake.first_copies(df).collect()
    assert len(out) == 1 and out[0].receive_count == 1 and out[0].copies == 3


def test_long_select_list_is_linear(spark):
    # A long comma list that fails late must not backtrack exponentially.
    cols = ",".join(f"c{i}" for i in range(60))
    df = spark.createDataFrame([("m", q(f"SELECT {cols} FROM silver.businesses WHERE x"))],
                               "message_id string, body string")
    df = df.select("message_id", "body", F.current_timestamp().alias("sent_at"),
                   F.current_timestamp().alias("received_at"), F.lit(1).alias("receive_count"))
    assert intake.classified(df).first().reason == "unsupported_query"


def test_long_sort_key_list_is_linear(spark):
    # Many comma-joined sort keys followed by an invalid LIMIT must fail fast.
    keys = ",".join("a" for _ in range(400))
    body = q(f"SELECT * {W} ORDER BY {keys} LIMIT x")
    ok_body = q(f"SELECT * {W} ORDER BY a DESC,b, c ASC ,d")
    df = spark.createDataFrame([("m", body), ("n", ok_body)], "message_id string, body string")
    df = df.select("message_id", "body", F.current_timestamp().alias("sent_at"),
                   F.current_timestamp().alias("received_at"), F.lit(1).alias("receive_count"))
    got = {r.message_id: r for r in intake.request_fields(df).collect()}
    assert "m" not in got
    assert got["n"].order_by == "a DESC,b, c ASC ,d"


def test_text_after_the_json_value_is_refused(spark):
    from tenantline.functions.requests import json_object_valid, wrapped_json

    good = '{"query":"SELECT 1"}'
    bodies = [good, f" {good}\n", good + "]", good + "] x", good + "},0] ", good + ",0", good + ' {"a":1}', "[]", "", None]
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    kept = frame.where(json_object_valid(wrapped_json(frame.body))).select("i").collect()
    assert sorted(r.i for r in kept) == [0, 1]
