"""Live batches: full ones leave at once, part-filled ones when their time is up, also after a restart."""

import json
import time

import pytest

from tenantline.streaming.live import live_batches, send_live


@pytest.fixture
def feed(spark, tmp_path):
    """A folder that takes records, a way to start the stream on it, and what the stream sent."""
    source, sent = str(tmp_path / "in"), {}
    spark.createDataFrame([], "tenant_id string, json string").write.parquet(source)

    def add(rows):
        spark.createDataFrame([(t, json.dumps(n)) for t, n in rows], "tenant_id string, json string").coalesce(1) \
            .write.mode("append").parquet(source)

    def start(flush_ms, lanes=1):
        stream = spark.readStream.schema("tenant_id string, json string").parquet(source)

        def send(batches, trigger):
            sent[trigger] = [(r.tenant, r.lane, r.batch_no, json.loads(r.payload), r.n_rows) for r in batches.collect()]

        return send_live(live_batches(stream, size=4, flush_ms=flush_ms, lanes=lanes), str(tmp_path / "progress"), send, "200 milliseconds")

    def batches():
        return sorted(b for trigger in sent.values() for b in trigger)

    return add, start, batches


def wait_for(batches, n, seconds=40):
    end = time.time() + seconds
    while len(batches()) < n and time.time() < end:
        time.sleep(0.2)
    return batches()


def test_batches_leave_full_or_in_time(feed):
    add, start, batches = feed
    query = start(flush_ms=1000)
    try:
        add([("a", i) for i in range(10)] + [("b", 0), (None, 1)])
        # Nothing more arrives, yet the rest of "a" and the one record of "b" leave.
        assert wait_for(batches, 4) == [("a", 0, 0, [0, 1, 2, 3], 4), ("a", 0, 1, [4, 5, 6, 7], 4), ("a", 0, 2, [8, 9], 2), ("b", 0, 0, [0], 1)]
        add([("b", 1)])
        assert wait_for(batches, 5)[-1] == ("b", 0, 1, [1], 1)
        time.sleep(2)
        assert len(batches()) == 5, "an old timer cut an empty batch"
    finally:
        query.stop()


def test_buffers_survive_a_restart(feed):
    add, start, batches = feed
    query = start(flush_ms=3_600_000)
    try:
        add([("a", 0), ("a", 1), ("a", 2), ("b", 0)])
        end = time.time() + 40
        while not any(p.numInputRows for p in query.recentProgress) and time.time() < end:
            time.sleep(0.2)
        assert batches() == []
    finally:
        query.stop()
    query = start(flush_ms=3_600_000)
    try:
        add([("a", 3), ("a", 4)])
        assert wait_for(batches, 1) == [("a", 0, 0, [0, 1, 2, 3], 4)]
    finally:
        query.stop()


def test_lanes_spread_a_tenant(feed):
    add, start, batches = feed
    query = start(flush_ms=500, lanes=3)
    try:
        add([("a", i) for i in range(40)])
        end = time.time() + 40
        while sum(b[4] for b in batches()) < 40 and time.time() < end:
            time.sleep(0.2)
        assert sorted(n for b in batches() for n in b[3]) == list(range(40))
        assert {b[1] for b in batches()} == {0, 1, 2} and all(b[4] <= 4 for b in batches())
    finally:
        query.stop()
