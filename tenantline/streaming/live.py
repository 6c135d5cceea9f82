"""Batches of a live stream: each leaves when it is full, or a moment after its first row came.

Rows wait in keyed state, one buffer per tenant, for at most ``flush_ms`` of processing time.
The first row of a batch sets the tenant's only timer; when the batch leaves, so does the timer.
A part-filled batch thus goes out although nothing more arrives, and a tenant without waiting
rows has no timer and costs nothing.

State and timers belong to the stream's checkpoint.  After a restart buffers go on from
where they were, and timers that ran out in between fire at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tenantline.operators.batching import BATCH_SIZE

KEY = "tenant_id"
FLUSH_MS = 1000
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _Batcher(StatefulProcessor):
    """Buffers the records of one tenant's lane.

    State: ``waiting``, the records of the open batch in order; ``mark``, the number of the next
    batch and the open batch's due time (null if none is open).
    """

    def __init__(self, size: int, flush_ms: int):
        self.size, self.flush_ms = size, flush_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "json string")
        self.mark = handle.getValueState("mark", "number long, due long")

    def _batches(self, key: tuple, number: int, batches: list[list[str]]) -> pd.DataFrame:
        return pd.DataFrame({
            "tenant": [key[0]] * len(batches), "lane": [key[1]] * len(batches), "batch_no": range(number, number + len(batches)),
            "n_rows": [len(b) for b in batches], "payload": ["[" + ",".join(b) + "]" for b in batches]})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        number, due = self.mark.get() if self.mark.exists() else (0, None)
        open_ = [r[0] for r in self.waiting.get()] if due is not None else []
        held, sent = len(open_), 0
        for frame in rows:
            open_ += frame["json"].tolist()
            full = len(open_) // self.size
            if full:
                yield self._batches(key, number, [open_[i * self.size:(i + 1) * self.size] for i in range(full)])
                open_, number, sent = open_[full * self.size:], number + full, sent + full
        if sent and due is not None:
            self.handle.deleteTimer(due)
            due = None
        if open_ and due is None:
            due = timerValues.getCurrentProcessingTimeInMs() + self.flush_ms
            self.handle.registerTimer(due)
        if sent and not open_:
            self.waiting.clear()
        elif sent or not held:
            self.waiting.put([(x,) for x in open_])
        else:
            self.waiting.appendList([(x,) for x in open_[held:]])
        self.mark.update((number, due))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        number, _ = self.mark.get()
        open_ = [r[0] for r in self.waiting.get()]
        self.waiting.clear()
        self.mark.update((number + 1, None))
        yield self._batches(key, number, [open_])

    def close(self) -> None:
        pass


def live_batches(records: DataFrame, key: str = KEY, size: int = BATCH_SIZE, flush_ms: int = FLUSH_MS, lanes: int = 1) -> DataFrame:
    """``(tenant, lane, batch_no, n_rows, payload)`` of a stream of ``key`` and ``json`` records.

    A batch holds at most ``size`` records of one tenant, is never empty, and leaves at the latest
    with the first trigger ``flush_ms`` after its first record came.  One lane keeps a tenant's records in
    the order of their arrival, in one task.  With more ``lanes`` a busy tenant spreads over as many
    tasks, and each lane numbers its own batches.  Records without a tenant are left out.
    """
    lane = F.pmod(F.xxhash64("json"), F.lit(lanes)).cast("int")
    schema = T.StructType([T.StructField("tenant", records.schema[key].dataType), *T.StructType.fromDDL(
        "lane int, batch_no long, n_rows int, payload string").fields])
    return records.where(F.col(key).isNotNull()).select(F.col(key).alias("tenant"), lane.alias("lane"), "json") \
        .groupBy("tenant", "lane").transformWithStateInPandas(_Batcher(size, flush_ms), schema, "append", "ProcessingTime")


def send_live(batches: DataFrame, checkpoint: str, send: Callable[[DataFrame, int], None], interval: str = "1 second") -> StreamingQuery:
    """Start the stream of :func:`live_batches`; ``send(batches, trigger)`` gets those of each trigger.

    A trigger that failed is sent again under its number.  Buffers and timers need the RocksDB
    state store, which this query uses whatever the session's other streams do.
    """
    spark = batches.sparkSession
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        return batches.writeStream.outputMode("append").foreachBatch(send).option("checkpointLocation", checkpoint) \
            .trigger(processingTime=interval).start()
    finally:
        spark.conf.set(_STORE, before)
