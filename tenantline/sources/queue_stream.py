"""A message queue as a streaming source that acknowledges what Spark has committed.

A queue can't be read twice, but a stream must be able to repeat a failed micro-batch.  So
every poll is written to a shared folder before its messages are handed on:

* the stream's offset is the number of the poll; each trigger makes one more, also after an
  empty one;
* a task polls only if its poll has no file yet.  A repeated task or micro-batch reads the file;
* when Spark commits an offset, the messages of all polls up to it are acknowledged, and the
  files this run has made are removed.

A message that was received but not acknowledged before a crash is handed out again by the
queue.  It is known from its earlier poll, so it is acknowledged and not handed on twice.

``connect`` gives a client as described in :mod:`tenantline.sources.queue`; it is called in
each task and must be picklable, like any function that runs on executors.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tenantline.sources.queue import ARROW_SCHEMA, MAX_RECEIVE

_POLL_SCHEMA = ARROW_SCHEMA.append(pa.field("receipt", pa.string())).append(pa.field("repeated", pa.bool_()))


@dataclass
class Poll(InputPartition):
    number: int
    reader: int


class PollFolder:
    """The files of polls: ``<number>/<reader>.parquet``, and how far messages are acknowledged."""

    def __init__(self, path: str):
        uri = f"file://{path.removeprefix('file:')}" if path.startswith(("/", "file:/")) and not path.startswith("file://") else path
        self.files, self.root = pa.fs.FileSystem.from_uri(uri)

    def _exists(self, path: str) -> bool:
        return self.files.get_file_info(path).type != pa.fs.FileType.NotFound

    def _write(self, path: str, write: Callable) -> None:
        """A whole file or none, whatever happens meanwhile."""
        part = f"{self.root}/part-{uuid.uuid4().hex}"
        self.files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with self.files.open_output_stream(part) as out:
            write(out)
        self.files.move(part, path)

    def acknowledged(self) -> int:
        """All polls up to this number are acknowledged."""
        path = f"{self.root}/acknowledged.json"
        if not self._exists(path):
            return 0
        with self.files.open_input_stream(path) as source:
            return json.loads(source.read())["polls"]

    def set_acknowledged(self, number: int) -> None:
        self._write(f"{self.root}/acknowledged.json", lambda out: out.write(json.dumps({"polls": number}).encode()))

    def has(self, number: int) -> bool:
        return self._exists(f"{self.root}/{number}")

    def polls(self, number: int) -> Iterator[pa.Table]:
        """What each reader received in a poll."""
        if self.has(number):
            for info in self.files.get_file_info(pa.fs.FileSelector(f"{self.root}/{number}")):
                yield pq.read_table(info.path, filesystem=self.files)

    def get(self, poll: Poll) -> pa.Table | None:
        path = f"{self.root}/{poll.number}/{poll.reader}.parquet"
        return pq.read_table(path, filesystem=self.files) if self._exists(path) else None

    def put(self, poll: Poll, messages: pa.Table) -> None:
        self._write(f"{self.root}/{poll.number}/{poll.reader}.parquet", lambda out: pq.write_table(messages, out))

    def remove(self, number: int) -> None:
        if self.has(number):
            self.files.delete_dir(f"{self.root}/{number}")


class QueueReader(DataSourceStreamReader):
    def __init__(self, connect: Callable, folder: str, readers: int, most: int):
        self.connect, self.folder, self.readers, self.most = connect, folder, readers, most
        self.planned: set[int] = set()  # polls of this run

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def latestOffset(self) -> dict:
        folder = PollFolder(self.folder)
        last = max([folder.acknowledged(), *self.planned])
        while folder.has(last + 1):
            last += 1
        return {"polls": last + 1}

    def partitions(self, start: dict, end: dict) -> list[Poll]:
        numbers = range(start["polls"] + 1, end["polls"] + 1)
        self.planned.update(numbers)
        return [Poll(n, r) for n in numbers for r in range(self.readers)]

    def _receive(self, client) -> list[dict]:
        """Up to ``most`` messages, a few per call, until the queue has no more for now."""
        received: list[dict] = []
        while len(received) < self.most:
            some = client.receive(min(MAX_RECEIVE, self.most - len(received)))
            if not some:
                break
            received += some
        return received

    def read(self, partition: Poll) -> Iterator[pa.RecordBatch]:
        folder = PollFolder(self.folder)
        messages = folder.get(partition)
        if messages is None:
            received = self._receive(self.connect())
            open_polls = range(folder.acknowledged() + 1, partition.number)
            known = {i for n in open_polls for poll in folder.polls(n) for i in poll.column("message_id").to_pylist()}
            for message in received:
                message["repeated"] = message["message_id"] in known
                known.add(message["message_id"])
            messages = pa.Table.from_pylist(received, schema=_POLL_SCHEMA)
            folder.put(partition, messages)
        fresh = messages.filter(pa.compute.invert(messages.column("repeated")))
        yield from fresh.select(ARROW_SCHEMA.names).to_batches()

    def commit(self, end: dict) -> None:
        folder, client = PollFolder(self.folder), self.connect()
        numbers = range(folder.acknowledged() + 1, end["polls"] + 1)
        for number in numbers:
            for poll in folder.polls(number):
                if len(poll):
                    client.acknowledge(poll.column("receipt").to_pylist())
        folder.set_acknowledged(max(folder.acknowledged(), end["polls"]))
        for number in numbers:
            if number in self.planned:
                folder.remove(number)
                self.planned.discard(number)


def queue_source(connect: Callable, folder: str, readers: int = 1, most: int = 1000, name: str = "queue") -> type[DataSource]:
    """A data source to register with ``spark.dataSource.register`` and read by its ``name``.

    ``folder`` is where polls are kept until they are acknowledged; on a cluster all machines must see
    it.  It belongs to one stream, like its checkpoint.  Each of the ``readers`` tasks takes at most
    ``most`` messages per trigger.
    """

    class QueueSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return "message_id string, body string, sent_at timestamp, received_at timestamp, receive_count int"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return QueueReader(connect, folder, readers, most)

    return QueueSource
