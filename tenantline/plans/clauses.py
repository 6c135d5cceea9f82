"""Answers that honour each request's own select list, ORDER BY and LIMIT.

Queue text is never handed to ``expr`` or ``spark.sql``: select lists may
name only table columns (or the aggregates COUNT, MIN, MAX, SUM, AVG over
them), sort keys only columns.  Anything else gets no answer here.

Select lists, orderings and limits stay data: each row's column values are encoded
to JSON texts once, and a request's object is assembled from the texts of the columns its
list names.  A row joins the orderings asked of it, each spelt in one way, and all
of them are numbered together by the distributed :func:`number_within`.  So the
number of Spark jobs does not depend on what requests ask for, and neither a hot
tenant nor a request without LIMIT lands in a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantline.functions.jsonenc import record_json, value_json
from tenantline.functions.sortkeys import ordering, sort_text, used_keys
from tenantline.operators import intake
from tenantline.operators.batching import BATCH_SIZE, ORDER_COLUMNS, payload_batches
from tenantline.operators.rows import cutoff
from tenantline.operators.sequence import number_within
from tenantline.session import materialize, scratch_path

KEY = "tenant_id"
AS_OF_TEXT = "2026-07-01 00:00:00+00:00"
ANSWER_SCHEMA = "message_id string, seq bigint, json string"

_SPLIT = r"\s*,\s*"
_AGG_RE = r"(?i)\A(COUNT|MIN|MAX|SUM|AVG)\(\s*(\*|[A-Za-z_][A-Za-z0-9_]*)\s*\)\z"
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def value_texts(rows: DataFrame) -> Column:
    """The JSON texts of a row's values, in the order of its columns."""
    return F.array(*[value_json(F.col(f"`{c}`")) for c in rows.columns])


def listed_columns(select_list: Column, columns: list[str]) -> tuple[Column, Column]:
    """Lower-case names a select list asks for (all for ``*``) and whether all exist."""
    names = F.transform(F.split(F.trim(select_list), _SPLIT), lambda x: F.lower(x))
    all_cols = F.array(*[F.lit(c.lower()) for c in columns])
    star = F.trim(select_list) == F.lit("*")
    wanted = F.when(star, all_cols).otherwise(names)
    valid = star | F.forall(names, lambda x: F.array_contains(all_cols, x))
    return wanted, valid


def assemble(wanted: Column, texts: Column, columns: list[str]) -> Column:
    """JSON object of the wanted columns, in order, from the ``texts`` of all values."""
    names = F.array(*[F.concat(value_json(F.lit(c)), F.lit(":")) for c in columns])
    lower = F.array(*[F.lit(c.lower()) for c in columns])

    def pair(name):
        at = F.array_position(lower, name).cast("int")
        return F.concat(F.element_at(names, at), F.element_at(texts, at))

    return F.concat(F.lit("{"), F.array_join(F.transform(wanted, pair), ","), F.lit("}"))


#: Rows of one ordering that meet the requests for it in one join group.
CHUNK_ROWS = 5_000


def _numbered(asked: DataFrame, rows: DataFrame, keys: list[str], used: set[str]) -> DataFrame:
    """``asked`` rows with ``_tl_pos``, their place among those alike in ``keys``, by ``_tl_order``."""
    sorted_by = asked.withColumn("_tl_sort", sort_text(F.col("_tl_order"), rows, used))
    return number_within(sorted_by, keys, [F.col("_tl_sort"), *[F.col(c).asc_nulls_first() for c in ORDER_COLUMNS]], out="_tl_pos")


def _orderings(requests: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct ``keys`` of the requests, with the ``_tl_most`` rows that any of them takes."""
    return requests.groupBy(*keys).agg(F.max(F.coalesce("row_limit", F.lit(2**63 - 1))).alias("_tl_most"))


def _first_rows(requests: DataFrame, numbered: DataFrame, keys: list[str]) -> DataFrame:
    """Each request with the first ``row_limit`` of its rows, or all of them.

    Requests and rows meet in chunks, so that no ordering's rows are in one task; a request is
    only repeated for the chunks that its limit needs.
    """
    counts = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tl_rows"))
    wanted = requests.join(counts, keys).withColumn("_tl_upto", F.least("row_limit", "_tl_rows")).where("_tl_upto > 0")
    chunks = F.sequence(F.lit(0).cast("long"), F.expr(f"(_tl_upto - 1) div {CHUNK_ROWS}"))
    return wanted.withColumn("_tl_chunk", F.explode(chunks)).join(
        numbered.withColumn("_tl_chunk", F.expr(f"_tl_pos div {CHUNK_ROWS}")), [*keys, "_tl_chunk"]).where("_tl_pos < _tl_upto")


def lookup_with_clauses(requests: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """``(message_id, seq, json)`` for lookups with a column list, sort keys and limit.

    Every request of a tenant with the same ordering sees the tenant's rows in the same
    order, so rows are numbered once per tenant and ordering, not per request.
    """
    cols = rows.columns
    wanted, valid = listed_columns(F.col("select_list"), cols)
    reqs = materialize(requests.select("message_id", key, "row_limit", ordering(F.col("order_by"), cols).alias("_tl_order"),
                                       wanted.alias("_tl_wanted"), valid.alias("_tl_valid"))
                       .where("_tl_valid and _tl_order is not null").drop("_tl_valid"))
    keys = [key, "_tl_order"]
    numbered = _numbered(rows.join(_orderings(reqs, keys), key), rows, keys, used_keys(reqs, "_tl_order"))
    slim = numbered.where("_tl_pos < _tl_most").select(*keys, "_tl_pos", value_texts(rows).alias("_tl_values"))
    return _first_rows(reqs, slim, keys).select(
        "message_id", (F.col("_tl_pos") + 1).cast("bigint").alias("seq"), assemble(F.col("_tl_wanted"), F.col("_tl_values"), cols).alias("json"))


def recent_requests(fields: DataFrame) -> DataFrame:
    """Recent-changes requests answerable here, with their parsed tail clauses.

    The text between ``) `` and ``;`` must be empty or ``ORDER BY keys`` with an
    optional ``LIMIT n``; the select list must be ``*``.
    """
    tail = F.trim(F.col("tail"))
    pat = r"(?is)\A(?:ORDER\s+BY\s+(.+?))?(?:(?:\A|\s+)LIMIT\s+([0-9]+))?\z"
    shaped = fields.where((F.col("type") == "recent_changes") & F.col("days").isNotNull()
                          & (F.trim(F.col("select_list")) == "*") & tail.rlike(pat))
    return shaped.select(
        "message_id", "days",
        F.nullif(F.regexp_extract(tail, pat, 1), F.lit("")).alias("order_by"),
        F.nullif(F.regexp_extract(tail, pat, 2), F.lit("")).try_cast("bigint").alias("row_limit"))


def recent_changes_answers(fields: DataFrame, rows: DataFrame, as_of=AS_OF_TEXT,
                           changed: str = "updated_at") -> DataFrame:
    """``(message_id, seq, json)``: all tenants' rows changed within each request's days.

    Rows join the distinct pairs of days and ordering by their age in days, so a pair meets only
    rows that it covers.
    """
    cols = rows.columns
    reqs = materialize(recent_requests(fields).withColumn("_tl_order", ordering(F.col("order_by"), cols)).where("_tl_order is not null"))
    keys = ["days", "_tl_order"]
    now = F.unix_micros(F.lit(as_of).cast("timestamp"))
    # Rows changed after ``as_of`` count as of age 0.
    age = F.greatest(F.lit(0).cast("long"), F.floor((now - F.unix_micros(F.col(changed))) / 86_400_000_000))
    aged = rows.where(F.col(changed).isNotNull()).withColumn("_tl_age", age)
    oldest = aged.agg(F.max("_tl_age")).first()[0] or 0
    ages = F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.col("days").cast("long"), F.lit(oldest))))
    asked = aged.join(_orderings(reqs, keys).withColumn("_tl_age", ages), "_tl_age") \
        .where(F.col(changed) >= cutoff(as_of, F.col("days"))).drop("_tl_age")
    slim = _numbered(asked, rows, keys, used_keys(reqs, "_tl_order")).where("_tl_pos < _tl_most").select(*keys, "_tl_pos", record_json(rows).alias("json"))
    return _first_rows(reqs, slim, keys).select("message_id", (F.col("_tl_pos") + 1).cast("bigint").alias("seq"), "json")


def _one_spelling(item: Column) -> Column:
    """An aggregate such as ``Sum( Balance )`` as ``SUM(balance)``."""
    return F.concat(F.upper(F.regexp_extract(item, _AGG_RE, 1)), F.lit("("), F.lower(F.regexp_extract(item, _AGG_RE, 2)), F.lit(")"))


def lookup_aggregates(requests: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """``(message_id, json)``: one object of aggregate values per aggregate lookup.

    Items are COUNT(*), COUNT/MIN/MAX of a column, or SUM/AVG of a numeric
    column.  Each distinct (function, column) pair is computed once per
    tenant by one grouped aggregate; requests pick their values from it.
    """
    fields = {f.name.lower(): f for f in rows.schema.fields}
    known = {"COUNT(*)": ("COUNT", "*")} | {
        f"{func}({name})": (func, name) for name, f in fields.items() for func in ("COUNT", "MIN", "MAX", "SUM", "AVG")
        if func not in ("SUM", "AVG") or isinstance(f.dataType, _NUMERIC)}
    items = F.split(F.trim(F.col("select_list")), _SPLIT)
    reqs = requests.where(F.col("row_limit").isNull() | (F.col("row_limit") > 0)).select("message_id", key, items.alias("_tl_items")) \
        .where(F.forall("_tl_items", lambda x: _one_spelling(x).isin(*known)))
    # No more than the table has columns to ask for, however requests spell them.
    wanted = [r[0] for r in reqs.select(F.explode(F.transform("_tl_items", _one_spelling))).distinct().collect()]
    pairs = sorted(known[item] for item in wanted)
    aggs, names = [], {}
    for i, (func, arg) in enumerate(pairs):
        name = f"_tl_a{i}"
        names[(func, arg)] = name
        col = F.lit(1) if arg == "*" else F.col(f"`{fields[arg].name}`")
        agg = {"COUNT": F.count, "MIN": F.min, "MAX": F.max, "SUM": F.sum, "AVG": F.avg}[func]
        if func in ("SUM", "AVG") and isinstance(fields[arg].dataType, (T.IntegralType, T.DecimalType)):
            # Summed as wide decimals: no overflow, and an average keeps all its digits.
            exact = F.sum(col.cast("decimal(20,0)") if isinstance(fields[arg].dataType, T.IntegralType) else col)
            aggs.append((exact if func == "SUM" else exact.cast("double") / F.nullif(F.count(col), F.lit(0))).alias(name))
        else:
            aggs.append(agg(col).alias(name))
    if not aggs:
        return rows.sparkSession.createDataFrame([], "message_id string, json string")
    per_tenant = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    joined = reqs.join(per_tenant, key, "left")
    # Item text -> JSON value text; a tenant without rows counts 0, all else null.
    pairs_map = []
    for item in wanted:
        value = F.col(names[known[item]])
        if known[item][0] == "COUNT":
            value = F.coalesce(value, F.lit(0))
        pairs_map += [F.lit(item), value_json(value)]
    values = F.create_map(*pairs_map)
    obj = F.concat(F.lit("{"), F.array_join(F.transform(
        "_tl_items", lambda x: F.concat(value_json(x), F.lit(":"), values[_one_spelling(x)])), ","), F.lit("}"))
    return joined.select("message_id", obj.alias("json"))


def clause_rejects(fields: DataFrame, rows: DataFrame) -> DataFrame:
    """Supported requests whose clauses cannot be admitted, with a reason.

    ``unknown_column``: a listed or sort column is not in the table;
    ``unsupported_clause``: the select list is neither ``*``, column names nor
    allow-listed aggregates, or a recent-changes request carries more than
    ORDER BY and LIMIT.  Columns: message_id, reason.
    """
    cols = rows.columns
    lower = [c.lower() for c in cols]
    all_cols = F.array(*[F.lit(c) for c in lower])
    items = F.split(F.trim(F.col("select_list")), _SPLIT)
    plain = F.forall(items, lambda x: x.rlike(r"\A[A-Za-z_][A-Za-z0-9_]*\z"))
    known = F.forall(items, lambda x: F.array_contains(all_cols, F.lower(x)))
    star = F.trim(F.col("select_list")) == F.lit("*")
    aggs = F.forall(items, lambda x: x.rlike(_AGG_RE))
    numeric = F.array(*[F.lit(f.name.lower()) for f in rows.schema.fields if isinstance(f.dataType, _NUMERIC)])

    def computable(item):
        func, arg = F.upper(F.regexp_extract(item, _AGG_RE, 1)), F.lower(F.regexp_extract(item, _AGG_RE, 2))
        return F.when(arg == "*", func == "COUNT").otherwise(
            ~func.isin("SUM", "AVG") | ~F.array_contains(all_cols, arg) | F.array_contains(numeric, arg))

    agg_cols = F.forall(items, lambda x: F.array_contains(
        F.array_union(all_cols, F.array(F.lit("*"))),
        F.lower(F.regexp_extract(x, _AGG_RE, 2))))
    recent_ok = recent_requests(fields).select(
        "message_id", F.col("order_by").alias("_tl_recent_keys"), F.lit(True).alias("_tl_ok"))
    tagged = fields.join(recent_ok, "message_id", "left")
    sort_keys = F.coalesce("order_by", "_tl_recent_keys")
    key_re = r"(?i)\A\s*(\S+)(?:\s+(?:ASC|DESC))?\s*\z"
    keys_known = sort_keys.isNull() | F.forall(F.split(sort_keys, _SPLIT), lambda k: F.array_contains(
        all_cols, F.lower(F.regexp_extract(k, key_re, 1))))
    # The order of rows does not matter to aggregates, so their sort keys are not judged.
    reason = (
        F.when(~(star | plain | (aggs & F.forall(items, computable))), F.lit("unsupported_clause"))
        .when((plain & ~known) | (aggs & ~agg_cols) | (~aggs & ~keys_known), F.lit("unknown_column"))
        .when((F.col("type") == "recent_changes") & F.col("_tl_ok").isNull(),
              F.lit("unsupported_clause")))
    return tagged.select("message_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def run_requests(messages: DataFrame, rows: DataFrame, key: str = KEY,
                 as_of=AS_OF_TEXT) -> DataFrame:
    """Every admitted request answered with its own clauses.

    Columns: message_id, kind (rows, aggregate, recent_changes, rejected), seq, json.
    A request whose clauses cannot be admitted (unknown columns, functions
    outside the allow-list, extra recent-changes clauses) gets one row of kind
    ``rejected`` with ``{"reason": ...}`` and does not affect the others.
    """
    fields = materialize(intake.request_fields(messages, keep=("received_at",)))
    lookups = fields.where(F.col("type") == "tenant_lookup")
    plain = lookup_with_clauses(lookups, rows, key).withColumn("kind", F.lit("rows"))
    aggs = lookup_aggregates(lookups, rows, key).select(
        "message_id", F.lit(1).cast("bigint").alias("seq"), "json").withColumn(
        "kind", F.lit("aggregate"))
    recent = recent_changes_answers(fields, rows, as_of).withColumn("kind", F.lit("recent_changes"))
    rejected = clause_rejects(fields, rows).select(
        "message_id", F.lit("rejected").alias("kind"), F.lit(None).cast("bigint").alias("seq"),
        F.to_json(F.struct("reason")).alias("json"))
    return plain.unionByName(aggs).unionByName(recent).unionByName(rejected).select(
        "message_id", "kind", "seq", "json")


def run_request_outcomes(messages: DataFrame, rows: DataFrame, rejects_path: str, key: str = KEY,
                         as_of=AS_OF_TEXT) -> DataFrame:
    """Every admitted request once: ``answered``, ``empty`` or ``rejected``, with its row count.

    Columns: message_id, type, outcome, n_rows.  Rejected requests are written to
    ``rejects_path`` with their reason.
    """
    fields = materialize(intake.request_fields(messages))
    clause_rejects(fields, rows).write.parquet(rejects_path)
    rejects = rows.sparkSession.read.parquet(rejects_path)
    counts = run_requests(messages, rows, key, as_of).where(F.col("kind") != "rejected") \
        .groupBy("message_id").agg(F.count(F.lit(1)).alias("_tl_n"))
    n_rows = F.coalesce("_tl_n", F.lit(0))
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(n_rows > 0, "answered").otherwise("empty")
    return fields.join(rejects, "message_id", "left").join(counts, "message_id", "left").select(
        "message_id", "type", outcome.alias("outcome"), n_rows.cast("bigint").alias("n_rows"))


# ---- jobs-----------------------------------------------------------------------

def _inputs(spark, folder):
    from tenantline.plans import jobs
    return jobs.messages(spark, folder), jobs.businesses(spark, folder)


def lookup_with_clauses_job(spark, folder):
    """Lookup answers honouring each request's column list, order and limit."""
    msgs, rows = _inputs(spark, folder)
    return lookup_with_clauses(intake.lookup_requests(msgs), rows)


def recent_changes_answers_job(spark, folder):
    """Recent-changes answers over all tenants, in each request's order and limit."""
    msgs, rows = _inputs(spark, folder)
    return recent_changes_answers(intake.request_fields(msgs), rows)


def lookup_aggregates_job(spark, folder):
    """Aggregate lookups (COUNT, MIN, MAX, SUM, AVG) answered per request."""
    msgs, rows = _inputs(spark, folder)
    return lookup_aggregates(intake.lookup_requests(msgs), rows)


def run_requests_job(spark, folder):
    msgs, rows = _inputs(spark, folder)
    return run_requests(msgs, rows)


def run_request_outcomes_job(spark, folder):
    """What became of each admitted request; rejects are written beside the checkpoints."""
    msgs, rows = _inputs(spark, folder)
    return run_request_outcomes(msgs, rows, scratch_path(spark, f"request-rejects-{uuid.uuid4().hex}"))


def tenant_export_with_clauses_job(spark, folder, size: int = BATCH_SIZE):
    """Clause-honouring answers delivered as per-tenant JSON array batches.

    Lookup answers are batched under the request's tenant; recent-changes
    answers, which span tenants, under the answered row's tenant.  Per tenant
    the order is request arrival, message id, then the request's own order.
    """
    msgs, rows = _inputs(spark, folder)
    answers = run_requests(msgs, rows).where(F.col("kind") != "rejected")
    fields = intake.request_fields(msgs, keep=("received_at",)).select(
        "message_id", F.col(KEY).alias("_tl_req_tenant"), "received_at")
    keyed = answers.join(fields, "message_id").withColumn(
        "_tl_tenant", F.coalesce(F.col("_tl_req_tenant"),
                                 F.get_json_object("json", "$.tenant_id")))
    keyed = keyed.where(F.col("_tl_tenant").isNotNull())
    order = [F.col("received_at").asc_nulls_first(), F.col("message_id").asc_nulls_first(),
             F.col("seq").asc_nulls_first()]
    numbered = number_within(keyed.select(F.col("_tl_tenant").alias(KEY), "received_at",
                                          "message_id", "seq", "json"), [KEY], order, out="_tl_pos")
    return payload_batches(numbered, [KEY], "_tl_pos", size).select(KEY, "batch_no", "n_rows",
                                                                      "payload")


DEFAULT_SQL = "SELECT tenant_id, count(*) AS rows, max(updated_at) AS last_update " \
              "FROM businesses GROUP BY tenant_id"


def sql_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
              args: dict | None = None) -> DataFrame:
    """Run trusted SQL over the given tables (static or streaming) as named views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def sql_query_job(spark, folder, sql: str = DEFAULT_SQL):
    """A trusted caller's SQL over the tenant table (default: rows per tenant)."""
    _, rows = _inputs(spark, folder)
    return sql_query(spark, sql, {"businesses": rows})
