"""The queue source: keeps polling, repeats failed micro-batches, acknowledges only what is committed."""

import os
import time
from collections import Counter

import pytest

from tenantline.sources.queue_stream import Poll, PollFolder, QueueReader, queue_source


def folder_queue(folder, hidden_for=3600.0):
    """A queue of made-up messages kept as files, so that all processes see it.

    A received message is hidden for a while and then handed out again unless it was acknowledged.
    """

    def connect():
        import datetime as dt
        import os
        import time

        class Client:
            def receive(self, most):
                assert most <= 10
                out = []
                for name in sorted(os.listdir(folder)):
                    number, _, hidden_until = name.partition("@")
                    if len(out) < most and float(hidden_until or 0) <= time.time():
                        receipt = f"{number}@{time.time() + hidden_for}"
                        try:
                            os.rename(f"{folder}/{name}", f"{folder}/{receipt}")
                        except FileNotFoundError:  # another reader received it first
                            continue
                        now = dt.datetime.now(dt.timezone.utc)
                        out.append({"message_id": number, "body": "{}", "sent_at": now, "received_at": now, "receive_count": 1, "receipt": receipt})
                return out

            def acknowledge(self, receipts):
                for receipt in receipts:
                    if os.path.exists(f"{folder}/{receipt}"):
                        os.remove(f"{folder}/{receipt}")

        return Client()

    return connect


@pytest.fixture
def queue(tmp_path):
    folder = tmp_path / "queue"
    folder.mkdir()

    def add(numbers):
        for n in numbers:
            (folder / f"m{n:04d}").touch()

    return str(folder), add


def wait(condition, seconds=40):
    end = time.time() + seconds
    while not condition() and time.time() < end:
        time.sleep(0.2)
    assert condition()


def test_every_message_once_through_a_failure_and_a_restart(spark, queue, tmp_path):
    folder, add = queue
    spark.dataSource.register(queue_source(folder_queue(folder), str(tmp_path / "polls"), readers=2, most=20, name="test_queue"))
    got, fail = {}, []

    def take(batch, number):
        ids = [r.message_id for r in batch.collect()]
        if fail and ids:
            fail.clear()
            raise RuntimeError("made up: the sink fails once")
        got[number] = ids

    def start():
        return spark.readStream.format("test_queue").load().writeStream.foreachBatch(take) \
            .option("checkpointLocation", str(tmp_path / "progress")).trigger(processingTime="200 milliseconds").start()

    def total():
        return sum(map(len, got.values()))

    add(range(57))
    query = start()
    wait(lambda: total() == 57)
    wait(lambda: not os.listdir(folder))  # acknowledged once the next trigger has begun
    add(range(57, 60))  # after empty polls
    wait(lambda: total() == 60)
    fail.append(True)
    add(range(60, 75))
    wait(lambda: not query.isActive)
    assert total() == 60 and len(os.listdir(folder)) >= 15, "acknowledged before the sink had it"
    query = start()
    try:
        wait(lambda: total() == 75)
        wait(lambda: not os.listdir(folder))
    finally:
        query.stop()
    assert max(Counter(i for ids in got.values() for i in ids).values()) == 1


def test_a_message_handed_out_again_is_not_repeated(queue, tmp_path):
    folder, add = queue
    add(range(3))
    reader = QueueReader(folder_queue(folder, hidden_for=0), str(tmp_path / "polls"), 1, 3)

    def read(number):
        return [i for batch in reader.read(Poll(number, 0)) for i in batch.column("message_id").to_pylist()]

    assert read(1) == ["m0000", "m0001", "m0002"] == read(1)
    add([3])
    reader.most = 4
    assert read(2) == ["m0003"]  # the others came again
    assert QueueReader(None, str(tmp_path / "polls"), 1, 3).latestOffset() == {"polls": 3}
    reader.commit({"polls": 2})
    assert os.listdir(folder) == [] and PollFolder(str(tmp_path / "polls")).acknowledged() == 2
