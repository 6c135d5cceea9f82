"""Queue landing: bounded receives, acknowledgement only after the file is written."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from tenantline.sources.queue import land_messages


class FakeQueue:
    """An in-memory queue of made-up messages that records calls."""

    def __init__(self, n, landing):
        t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
        self.items = [{"message_id": f"m{i}", "body": "{}", "sent_at": t, "received_at": t,
                       "receive_count": 1, "receipt": i} for i in range(n)]
        self.landing = landing
        self.sizes, self.acked = [], []

    def receive(self, max_messages):
        out, self.items = self.items[:max_messages], self.items[max_messages:]
        self.sizes.append(len(out))
        return out

    def acknowledge(self, receipts):
        landed = sum(pq.read_table(os.path.join(self.landing, f)).num_rows
                     for f in os.listdir(self.landing) if f.endswith(".parquet"))
        assert landed >= len(self.acked) + len(receipts)
        self.acked.extend(receipts)


def test_land_then_acknowledge():
    landing = tempfile.mkdtemp(prefix="landing-")
    q = FakeQueue(57, landing)
    landed, files = land_messages(q, landing, file_rows=20)
    assert landed == 57 and files == 3
    assert max(q.sizes) <= 10
    assert sorted(q.acked) == list(range(57))
