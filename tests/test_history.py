"""Record histories against a walk over each record's versions."""

import json
import math
from collections import defaultdict

import pytest

from tenantline.operators.history import record_changes, record_history
from tenantline.plans import jobs


def _plain(value):
    """A value that equals itself, NaN included."""
    return "NaN" if isinstance(value, float) and math.isnan(value) else tuple(value) if isinstance(value, list) else value


def _walk(rows):
    """``{(row, valid_to)}`` by taking each record's versions in the order they landed."""
    records, found = defaultdict(lambda: defaultdict(list)), set()
    for r in rows:
        records[r["id"]][r["ingested_at"]].append(r)
    for moments in records.values():
        top, valid = -1, []
        for at in sorted(moments):
            newest = max(-1 if r["version"] is None else r["version"] for r in moments[at])
            if newest >= top:
                top = newest
                found |= {(r, at) for r in valid}
                valid = [tuple(map(_plain, r)) for r in moments[at] if (-1 if r["version"] is None else r["version"]) == newest]
        found |= {(r, None) for r in valid}
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("hot", [False, True])
def test_history_equals_a_walk_over_versions(spark, data_dir, name, hot):
    rows = jobs.businesses(spark, f"{data_dir}/{name}")
    if hot:  # a third of all rows are versions of one record, which reaches over several ranges
        rows = rows.selectExpr("if(id % 3 = 0, 0L, id) as id", *rows.columns[1:])
    found = [(tuple(map(_plain, r[:-1])), r[-1]) for r in record_history(rows, partitions=7).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _walk(rows.collect())


def test_changes_lead_from_the_first_version_to_the_newest(spark):
    schema = "id long, version int, name string, score double, tags array<string>, place struct<city:string>, ingested_at timestamp_ntz"
    import datetime as dt
    day = [dt.datetime(2026, 1, d) for d in range(1, 8)]
    rows = spark.createDataFrame([
        (1, None, "a", math.nan, [], None, day[0]),
        (1, 1, "a", math.nan, None, (None,), day[1]),  # an empty list is not null, nor is a place without a city
        (1, 1, "", 0.0, None, (None,), day[2]),
        (1, 3, None, -0.0, ["x", "y"], ("B",), day[3]),
        (1, 2, "late", 9.0, None, None, day[4]),  # never valid
        (1, 3, None, 0.0, ["y", "x"], ("B",), day[5]),
        (2, 1, "alone", 1.0, None, None, day[0]),
    ], schema)
    found = {(r.id, r.changed_at.day, r.field): (r.version, json.loads(r.old_value), json.loads(r.new_value))
             for r in record_changes(record_history(rows)).collect()}
    assert found == {
        (1, 2, "tags"): (1, [], None), (1, 2, "place"): (1, None, {"city": None}),
        (1, 3, "name"): (1, "a", ""), (1, 3, "score"): (1, "NaN", 0.0),
        (1, 4, "name"): (3, "", None), (1, 4, "tags"): (3, None, ["x", "y"]), (1, 4, "place"): (3, {"city": None}, {"city": "B"}),
        (1, 6, "tags"): (3, ["x", "y"], ["y", "x"]),
    }
