"""Column expressions that read export requests out of raw queue messages.

A queue message body is expected to be a JSON object with a string field
``query``.  The query text is one of two accepted request forms:

* a tenant lookup::

      SELECT <list> FROM <table> WHERE tenant_id = '<id>'
        [ORDER BY <key> [ASC|DESC], ...] [LIMIT <digits>] [;]

* a recent-changes request::

      SELECT <list> FROM <table> WHERE (updated_at >= CURRENT_TIMESTAMP
        - INTERVAL <n> DAY <text>) <text>;

Everything here is a JVM-side column expression (variant parsing and Java
regular expressions), so it runs inside whole-stage code generation and never
hands a message to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TABLE = "bronze.businesses"

# Separator of select-list items: a comma with white space on at least one
# side.  A comma without white space is already part of a non-space run, so
# this accepts the same lists as "\s*,\s*" without the exponential
# backtracking that ambiguity causes on long comma lists.
_LIST = r"(\S+(?:(?:\s+,\s*|,\s+)\S+)*)"
# Sort keys joined by commas, each optionally followed by ASC or DESC.  As
# for the select list, a comma without white space after a bare key already
# belongs to the key's non-space run, so it is only a separator after ASC or
# DESC; this keeps matching linear on long comma lists.
_KEYS = (r"(?:[^\s;]+\s+(?:ASC|DESC)\s*,\s*|[^\s;]+(?:\s+,\s*|,\s+))*"
         r"[^\s;]+(?:\s+(?:ASC|DESC))?")


def _quote(text: str) -> str:
    """Quote literal text for a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def lookup_pattern(table: str = DEFAULT_TABLE) -> str:
    """Java regex of the tenant-lookup form; groups: list, id, keys, limit."""
    return (
        r"(?i)\A\s*SELECT\s+" + _LIST
        + r"\s+FROM\s+" + _quote(table)
        + r"\s+WHERE\s+tenant_id\s*=\s*'([A-Za-z0-9-]+)'"
        + r"(?:\s+ORDER\s+BY\s+(" + _KEYS + r"))?"
        + r"(?:\s+LIMIT\s+(\d+))?\s*;?\s*\z"
    )


def recent_pattern(table: str = DEFAULT_TABLE) -> str:
    """Java regex of the recent-changes form; groups: list, days, inner, tail.

    The spacing from FROM to INTERVAL, after DAY and after the closing
    parenthesis is literal, and the text must end with ';'.  Free text may span
    lines.
    """
    return (
        r"(?is)\A\s*SELECT\s+" + _LIST
        + r"\s+" + _quote(f"FROM {table} WHERE (updated_at >= CURRENT_TIMESTAMP - INTERVAL ")
        + r"(.*) DAY (.*)\) (.*);\z"
    )


def wrapped_json(body: Column) -> Column:
    """Parse the body as the first element of a variant array: null unless it is one strict JSON value.

    ``try_parse_json`` rejects single quotes, repeated keys and trailing commas
    but accepts trailing text after the first value.  The body is therefore
    followed by its own hash, which is the second element only if nothing
    closes the array or adds a value before it.
    """
    seal = F.sha2(body, 256)
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), seal, F.lit('"]')))
    return F.when(F.try_variant_get(parsed, "$[1]", "string") == seal, parsed)


def json_object_valid(wrapped: Column) -> Column:
    """True when the wrapped body holds exactly one value and it is an object."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    return F.coalesce(
        wrapped.isNotNull()
        & first.isNotNull()
        & F.schema_of_variant(first).startswith("OBJECT"),
        F.lit(False),
    )


def query_is_string(wrapped: Column) -> Column:
    """True when the object's ``query`` field holds a JSON string."""
    field = F.try_variant_get(wrapped, "$[0].query", "variant")
    return F.coalesce(F.schema_of_variant(field) == F.lit("STRING"), F.lit(False))


def trim_control(text: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(text, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def query_text(body: Column) -> Column:
    """The trimmed ``query`` string of a strictly valid JSON object, else null."""
    wrapped = wrapped_json(body)
    ok = json_object_valid(wrapped) & query_is_string(wrapped)
    return F.when(ok, trim_control(F.try_variant_get(wrapped, "$[0].query", "string")))


def reject_reason(body: Column, request_type: Column) -> Column:
    """Why a message cannot be answered as a lookup, or null if it can."""
    wrapped = wrapped_json(body)
    return (
        F.when(~json_object_valid(wrapped), F.lit("malformed_json"))
        .when(~query_is_string(wrapped), F.lit("missing_query"))
        .when(F.coalesce(request_type, F.lit("")) != F.lit("tenant_lookup"),
              F.lit("unsupported_query"))
    )


def request_type(query: Column, table: str = DEFAULT_TABLE) -> Column:
    """``tenant_lookup``, else ``recent_changes``, else null."""
    return (
        F.when(query.rlike(lookup_pattern(table)), F.lit("tenant_lookup"))
        .when(query.rlike(recent_pattern(table)), F.lit("recent_changes"))
    )


def _group(query: Column, pattern: str, idx: int) -> Column:
    return F.nullif(F.regexp_extract(query, pattern, idx), F.lit(""))


def lookup_fields(query: Column, table: str = DEFAULT_TABLE) -> dict[str, Column]:
    """Tenant id, select list, sort-key text and limit of a lookup request."""
    pat = lookup_pattern(table)
    return {
        "tenant_id": F.regexp_extract(query, pat, 2),
        "select_list": F.regexp_extract(query, pat, 1),
        "order_by": _group(query, pat, 3),
        "row_limit": _group(query, pat, 4).try_cast("bigint"),
    }


def recent_fields(query: Column, table: str = DEFAULT_TABLE) -> dict[str, Column]:
    """Select list, look-back days and trailing clause text of a recent-changes request."""
    pat = recent_pattern(table)
    days_text = F.regexp_replace(F.regexp_extract(query, pat, 2), r"[ ']", "")
    return {
        "select_list": F.regexp_extract(query, pat, 1),
        "days": F.when(days_text.rlike(r"\A[+-]?[0-9]+\z"), days_text.try_cast("int")),
        "inner": F.regexp_extract(query, pat, 3),
        "tail": F.regexp_extract(query, pat, 4),
    }
