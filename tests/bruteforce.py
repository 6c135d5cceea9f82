"""Plain-Python statements of request handling, used to check the Spark jobs.

These re-state the request rules word by word (and with Python's ``json``) over
rows collected from small test tables; they are deliberately naive.
"""

import json
import re

TABLE = "bronze.businesses"
RECENT = f" from {TABLE} where (updated_at >= current_timestamp - interval "
ID_CHARS = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-")


class Parts(tuple):
    """What a request states, counted from 1."""

    def group(self, i):
        return self[i - 1]


def _words(text):
    """Words between ASCII white space, with where they begin and end."""
    return [(m.group(), m.start(), m.end()) for m in re.finditer(r"\S+", text, re.ASCII)]


def _joined(words, directions=False):
    """Whether commas join the words; sort keys may each have a direction."""
    if not words or (len(words) > 1 and "," in (words[0], words[-1])):
        return False
    directed = False  # the word before is a direction and nothing else
    for left, right in zip(words, words[1:]):
        if left.endswith(",") or right.startswith(","):
            directed = False
        elif directions and not directed and right.split(",")[0].upper() in ("ASC", "DESC"):
            directed = "," not in right
        else:
            return False
    return True


def _lookup(query):
    words = _words(query)
    upper = [w.upper() for w, _, _ in words]
    heads = [i for i in range(2, len(words)) if upper[i:i + 3] == ["FROM", TABLE.upper(), "WHERE"]]
    if not heads or upper[0] != "SELECT" or not _joined([w for w, _, _ in words[1:heads[0]]]):
        return None
    listed = query[words[1][1]:words[heads[0] - 1][2]]
    column, equals, value = query[words[heads[0] + 2][2]:].partition("=")
    opening, *value = value.split("'", 2)
    if column.strip().lower() != "tenant_id" or not equals or opening.strip() or len(value) != 2:
        return None
    tenant, rest = value
    rest = rest.rstrip().removesuffix(";").rstrip()
    if not tenant or set(tenant) - ID_CHARS or ";" in rest or rest[:1].strip():
        return None
    words, limit, keys = _words(rest), None, None
    if len(words) > 1 and words[-2][0].upper() == "LIMIT" and words[-1][0].isdecimal():
        limit = words[-1][0]
        words = words[:-2]
    if words:
        if [w.upper() for w, _, _ in words[:2]] != ["ORDER", "BY"] or not _joined([w for w, _, _ in words[2:]], True):
            return None
        keys = rest[words[2][1]:words[-1][2]]
    return Parts((listed, tenant, keys, limit))


def _recent(query):
    lower = query.lower()
    at = lower.find(RECENT)
    words = _words(query[:max(at, 0)])
    if len(words) < 2 or words[0][0].upper() != "SELECT" or not _joined([w for w, _, _ in words[1:]]) or query[-1] != ";":
        return None
    rest = query[at + len(RECENT):-1]
    close = rest.rfind(") ")
    day = rest.lower().rfind(" day ", 0, max(close, 0))
    if day < 0:
        return None
    return Parts((query[words[1][1]:words[-1][2]], rest[:day], rest[day + 5:close], rest[close + 2:]))


class _Bad(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Bad()
    return dict(pairs)


def _const(_):
    raise _Bad()


def decode(body):
    """(reason, query): reason is malformed_json / missing_query / None."""
    try:
        obj = json.loads(body, object_pairs_hook=_pairs, parse_constant=_const)
    except (ValueError, _Bad):
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    q = obj.get("query")
    if not isinstance(q, str):
        return "missing_query", None
    i, j = 0, len(q)
    while i < j and ord(q[i]) <= 0x20:
        i += 1
    while j > i and ord(q[j - 1]) <= 0x20:
        j -= 1
    return None, q[i:j]


def classify(query):
    if query is None:
        return None, None
    for kind, read in (("tenant_lookup", _lookup), ("recent_changes", _recent)):
        parts = read(query)
        if parts:
            return kind, parts
    return None, None


def first_copies(messages):
    """messages: list of dicts; returns {message_id: first copy}."""
    out = {}
    for m in messages:
        cur = out.get(m["message_id"])
        if cur is None or (m["received_at"], m["receive_count"]) < (cur["received_at"],
                                                                     cur["receive_count"]):
            out[m["message_id"]] = m
    return out
