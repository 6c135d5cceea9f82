"""Landing queue messages durably before acknowledging them.

A queue has no replayable offsets, so the streaming jobs do not read it
directly.  Lander tasks on the executors poll the queue (at most 10 messages
per receive), write what they received as a Parquet file into a landing
folder, and only then acknowledge (delete) those messages.  A crash between
the write and the acknowledgement makes the queue hand the messages out
again; they land twice and the request stream keeps the first copy of each
message id, so nothing is lost and nothing is answered twice.

A queue client is any object with::

    receive(max_messages) -> list[dict]   # message_id, body, sent_at,
                                          # received_at, receive_count, receipt
    acknowledge(receipts: list) -> None

:class:`PartitionQueue` serves the rows of one DataFrame partition as such a
queue (oldest receipt first), which lets a stored message table be landed
with the same code path.
"""

from __future__ import annotations

import uuid

import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_FIELDS = ["message_id", "body", "sent_at", "received_at", "receive_count"]
ARROW_SCHEMA = pa.schema([
    ("message_id", pa.string()), ("body", pa.string()),
    ("sent_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC")),
    ("receive_count", pa.int32()),
])
MAX_RECEIVE = 10


def _write_file(messages: list[dict], landing_dir: str, tag: str) -> str:
    """Write one landing file atomically (temporary name, then rename)."""
    table = pa.Table.from_pylist([{k: m[k] for k in MESSAGE_FIELDS} for m in messages],
                                 schema=ARROW_SCHEMA)
    fs, root = pa.fs.FileSystem.from_uri(landing_dir) if "://" in landing_dir else \
        (pa.fs.LocalFileSystem(), landing_dir)
    fs.create_dir(root, recursive=True)
    final = f"{root.rstrip('/')}/part-{tag}-{uuid.uuid4().hex}.parquet"
    temp = f"{root.rstrip('/')}/_tmp-{uuid.uuid4().hex}"
    pq.write_table(table, temp, filesystem=fs)
    fs.move(temp, final)
    return final


def land_messages(client, landing_dir: str, file_rows: int = 1000,
                  max_receive: int = MAX_RECEIVE, tag: str = "lander") -> tuple[int, int]:
    """Drain ``client`` into landing files; acknowledge each file's messages after it is written.

    Returns ``(messages landed, files written)``.
    """
    landed = files = 0
    pending: list[dict] = []

    def flush():
        nonlocal landed, files, pending
        if pending:
            _write_file(pending, landing_dir, tag)
            client.acknowledge([m["receipt"] for m in pending])
            landed += len(pending)
            files += 1
            pending = []

    while True:
        got = client.receive(max_receive)
        if len(got) > max_receive:
            raise ValueError("queue returned more messages than asked for")
        if not got:
            break
        pending.extend(got)
        if len(pending) >= file_rows:
            flush()
    flush()
    return landed, files


class PartitionQueue:
    """One partition's messages served as a queue, oldest receipt first."""

    def __init__(self, frame: pd.DataFrame):
        self._rows = frame.sort_values(["received_at", "receive_count"], kind="mergesort") \
            .to_dict("records")
        self._next = 0
        self.acknowledged: list = []
        self.receives: list[int] = []

    def receive(self, max_messages: int) -> list[dict]:
        batch = self._rows[self._next:self._next + max_messages]
        self._next += len(batch)
        out = []
        for i, row in enumerate(batch):
            msg = dict(row)
            msg["receipt"] = self._next - len(batch) + i
            out.append(msg)
        self.receives.append(len(out))
        return out

    def acknowledge(self, receipts: list) -> None:
        self.acknowledged.extend(receipts)


def land_table(messages: DataFrame, landing_dir: str, file_rows: int = 1000) -> DataFrame:
    """Land a stored message table through per-partition queues, on the executors.

    Copies of one message id are co-partitioned (hash on the id) and served
    in receipt order, so an earlier copy never lands after a later one.
    Returns one row per lander task: ``(messages, files)``.
    """
    parts = messages.select(*MESSAGE_FIELDS).repartition("message_id")

    def run(frames):
        from pyspark import TaskContext

        tag = f"p{TaskContext.get().partitionId():05d}"
        frame = pd.concat(list(frames), ignore_index=True) if frames else None
        if frame is None or frame.empty:
            yield pd.DataFrame({"messages": [0], "files": [0]})
            return
        landed, files = land_messages(PartitionQueue(frame), landing_dir, file_rows, tag=tag)
        yield pd.DataFrame({"messages": [landed], "files": [files]})

    return parts.mapInPandas(lambda it: run(list(it)), "messages long, files long")


def landed_count(report: DataFrame) -> int:
    return report.agg(F.sum("messages")).first()[0] or 0
