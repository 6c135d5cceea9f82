"""Repeated substrings across documents, found by merging Burrows-Wheeler transforms.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id.

1. Every window of ``LENGTH`` bytes has a key, the smallest hash among its short
   seeds, so equal windows have equal keys.  Neighbouring windows mostly share theirs
   and form a run.  Keys that occur once in the whole corpus end the matter for most
   of the text; the others are noted in a bit filter of fixed size.
2. The text of the remaining runs is dealt out by key, each distinct piece once with
   the smallest id that holds it, so that the inside of a passage shared by a third of
   all documents is as small as any other.  At its edges each document has a piece of
   its own under the same key.  Keys with over ``_CROWD`` distinct pieces are left out
   here: their windows are dealt out one by one, by a hash of the whole window.
3. Within a bucket, shards of pieces get a suffix order and its transform each.  The
   transforms are merged by refining their interleave: each round orders all suffixes
   by two more letters, reading only the transforms, and splits the intervals of equal
   prefixes.  Suffixes alone in their interval leave.  After ``LENGTH`` letters the
   intervals left are the repeated windows, each with its smallest id.
4. Runs look up their piece and take the windows that an earlier document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import bloom, shingles, tables
from tenantline.session import checkpoint_dir

LENGTH = 50
SEED = 20
#: Bits of the filter of repeated keys, 16 MB.  If more keys repeat than it can tell
#: apart, more runs are looked at and the result stays the same.
FILTER_BITS = 27
_KEYS_PER_BUCKET = 4_000_000
_BYTES_PER_BUCKET = 4_000_000
_CROWD = 20_000
_FEW = 8  # runs of a key that a partition need not report
_SHARD = 1 << 18
_HELD_PIECES = 300_000
_END = 255  # ends each piece; no UTF-8 text holds this byte


def _slide_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


class _Runs:
    """Runs of windows with a common key in some texts laid end to end."""

    def __init__(self, texts: list[str | None], length: int):
        coded = [t.encode() if t else b"" for t in texts]
        self.bytes = b"".join(coded)
        data = np.frombuffer(self.bytes, dtype=np.uint8)
        ends = np.cumsum(np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)))
        begins = ends - np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        fits = ends - begins >= length
        self.sums = shingles.prefix_sums(data)
        self.text = self.first = self.last = np.zeros(0, dtype=np.int64)
        self.key = np.zeros(0, dtype=np.uint64)
        self.begins, self.length = begins, length
        if not fits.any():
            return
        seed = min(SEED, length)
        keys = _slide_min(shingles.mix(shingles.rolling_hashes(self.sums, seed)), length - seed + 1)
        numbers, first, stop = np.flatnonzero(fits), begins[fits], ends[fits] - length + 1
        change = np.zeros(len(keys) + 1, dtype=bool)
        change[1:-1] = keys[1:] != keys[:-1]
        change[first] = change[stop] = True
        at = np.flatnonzero(change)
        owner = np.searchsorted(first, at[:-1], side="right") - 1
        inside = (owner >= 0) & (at[:-1] < stop[np.maximum(owner, 0)])
        self.text, self.first, self.last = numbers[owner[inside]], at[:-1][inside], at[1:][inside] - 1
        self.key = shingles.mix(keys[self.first])  # minima crowd near zero; spread them again

    def keep(self, mask: np.ndarray) -> None:
        self.text, self.first, self.last, self.key = (x[mask] for x in (self.text, self.first, self.last, self.key))

    def among(self, keys: np.ndarray) -> np.ndarray:
        """Which runs have one of the sorted ``keys``."""
        at = np.searchsorted(keys, self.key)
        at[at == len(keys)] = 0
        return keys[at] == self.key if len(keys) else np.zeros(len(at), dtype=bool)

    def part(self) -> None:
        """Make each window a run of its own."""
        windows = self.last - self.first + 1
        self.text, self.key, first = (np.repeat(x, windows) for x in (self.text, self.key, self.first))
        self.first = self.last = first + np.arange(len(first)) - np.repeat(np.cumsum(windows) - windows, windows)

    def piece_hashes(self) -> np.ndarray:
        return _piece_hashes(self.sums, self.first, self.last + self.length)


def _piece_hashes(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return shingles.mix(shingles.span_hashes(sums, begins, ends) + (ends - begins).astype(np.uint64))


def _short(keys: np.ndarray) -> np.ndarray:
    """Half of each key: beside a piece's own hash it is enough, and it travels lighter."""
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _key_lister(length: int, bucket_bits: int):
    """Keys of a partition, those of several documents twice, packed by bucket.

    ``often`` has the keys of over ``_FEW`` runs, each followed by their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, again, size = [], [], 0

        def packed() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held))
            every = np.sort(np.concatenate([keys, *again]))
            often = np.unique(every[_FEW:][every[_FEW:] == every[:-_FEW]])
            counts = np.searchsorted(every, often, side="right") - np.searchsorted(every, often)
            third = np.zeros(len(keys), dtype=bool)
            third[2:] = keys[2:] == keys[:-2]
            keys = keys[~third]
            bucket = keys >> np.uint64(64 - bucket_bits) if bucket_bits else np.zeros(len(keys), dtype=np.uint64)
            low = (keys >> np.uint64(32 - bucket_bits)).astype(np.uint32)
            names, at = np.unique(bucket, return_index=True)
            parts = np.split(low, at[1:])
            numbered = np.split(np.c_[often, counts.astype(np.uint64)], np.searchsorted(often, keys[at[1:]]))
            return pa.RecordBatch.from_arrays(
                [pa.array(names.astype(np.int32)), *[pa.array([p.tobytes() for p in x], pa.binary()) for x in (parts, numbered)]],
                ["bucket", "keys", "often"])

        for _, texts in tables.pieces(batches):
            runs = _Runs(texts, length)
            order = np.lexsort((runs.text, runs.key))
            key, text = runs.key[order], runs.text[order]
            fresh = np.ones(len(key), dtype=bool)
            fresh[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
            held.append(key[fresh])
            again.append(key[~fresh])
            size += len(key)
            if size > _KEYS_PER_BUCKET:
                yield packed()
                held, again, size = [], [], 0
        if size:
            yield packed()

    return run


def _repeats(bucket_bits: int, crowd: int):
    """The part of the bit filter that a bucket's repeated keys fill, and its keys of over ``crowd`` runs."""

    def run(table: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in table.column("keys")]))
        twice = keys[1:][keys[1:] == keys[:-1]]
        bits = np.zeros(1 << (FILTER_BITS - bucket_bits), dtype=bool)
        bits[twice >> np.uint32(32 - FILTER_BITS + bucket_bits)] = True
        often = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table.column("often")]).reshape(-1, 2)
        names, at = np.unique(often[:, 0], return_inverse=True)
        crowded = names[np.bincount(at, often[:, 1], len(names)) > crowd]
        return pa.table({"bucket": table.column("bucket").slice(0, 1), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                         "crowded": pa.array([crowded.tobytes()], pa.binary())})

    return run


def _hit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1


def _piece_namer(length: int, keys: np.ndarray):
    """Key and hash of the pieces that have one of the ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in tables.pieces(batches):
            runs = _Runs(texts, length)
            runs.keep(runs.among(keys))
            yield pa.RecordBatch.from_arrays([pa.array(runs.key.view(np.int64)), pa.array(runs.piece_hashes().view(np.int64))], ["key", "hash"])

    return run


def _piece_lister(length: int, repeated, buckets: int, crowded: np.ndarray):
    """Distinct pieces of a partition's repeated runs with the smallest id that holds each, but for ``crowded`` keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(repeated.value, dtype=np.uint8)
        held: dict[tuple[int, int], tuple[int, int, bytes]] = {}

        def packed() -> pa.RecordBatch:
            keys = np.array([k for k, _ in held], dtype=np.uint64)
            return pa.RecordBatch.from_arrays([
                pa.array((keys % np.uint64(buckets)).astype(np.int32)), pa.array(_short(keys)),
                *[pa.array([x[i] for x in held.values()], pa.binary() if i == 2 else pa.int64()) for i in range(3)]],
                ["bucket", "key", "first_id", "last_id", "piece"])

        for part, texts in tables.pieces(batches):
            runs = _Runs(texts, length)
            runs.keep(_hit(bits, runs.key) & ~runs.among(crowded))
            ids = part.column(0).to_numpy()
            for key, name, a, b, i in zip(runs.key.tolist(), runs.piece_hashes().tolist(), runs.first.tolist(),
                                          (runs.last + length).tolist(), ids[runs.text].tolist()):
                known = held.get((key, name))
                if known is None:
                    held[key, name] = (i, i, runs.bytes[a:b])
                elif not known[0] <= i <= known[1]:
                    held[key, name] = (min(i, known[0]), max(i, known[1]), known[2])
            if len(held) > _HELD_PIECES:
                yield packed()
                held = {}
        if held:
            yield packed()

    return run


def _suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Positions of a shard's suffixes, in order of ``length`` letters at least."""
    wide = np.concatenate([text, np.full(8, _END, dtype=np.uint8)]).astype(np.uint64)
    key = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | wide[i:i + len(text)]
    step = 8
    while True:
        order = np.argsort(key)
        if step >= length:
            return order
        ranked = key[order]
        rank = np.empty(len(text), dtype=np.uint64)
        rank[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
        after = np.zeros(len(text), dtype=np.uint64)
        after[:-step] = rank[step:] + np.uint64(1)
        key = (rank << np.uint64(32)) | after
        step *= 2


def merged_intervals(shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all shards that share their first ``length`` letters with another.

    Gives positions in the shards laid end to end, and the number of the
    interval each belongs to.  Works on the shards' transforms alone.
    """
    positions, letters, steps, base = [], [], [], 0
    for text in shards:
        order = _suffix_order(text, length)
        before = text[order - 1]  # the transform: the letter in front of each suffix
        # Where the suffix one letter longer stands in this shard.
        step = np.empty(len(text), dtype=np.int64)
        step[np.argsort(before, kind="stable")] = np.arange(len(text))
        positions.append(order + base)
        letters.append(before)
        steps.append(step + base)
        base += len(text)
    position, letter, step = map(np.concatenate, (positions, letters, steps))
    two = (letter[step].astype(np.uint16) << np.uint16(8)) | letter  # the two letters in front
    two_steps = step[step]
    at, interval = np.arange(base), np.zeros(base, dtype=np.int64)
    todo = length
    while todo and len(at):
        wide = todo > 1
        front = (two if wide else letter)[at]
        order = np.argsort(front, kind="stable")
        front, interval = front[order], interval[order]
        at = (two_steps if wide else step)[at[order]]
        todo -= 1 + wide
        new = np.ones(len(at) + 1, dtype=bool)
        new[1:-1] = (front[1:] != front[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(new[:-1] & new[1:])  # one alone stays alone however many letters follow
        at, interval = at[shared], np.cumsum(new[:-1])[shared]
    return position[at], interval


def _earliest(length: int):
    """For every piece of a bucket, the smallest id that holds each of its windows, as runs."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        key, first, final = (table.column(c).to_numpy() for c in ("key", "first_id", "last_id"))
        listed, names = table.column("piece").to_pylist(), []
        for i in range(0, len(listed), 3000):
            ends = np.cumsum(np.fromiter(map(len, listed[i:i + 3000]), dtype=np.int64))
            sums = shingles.prefix_sums(np.frombuffer(b"".join(listed[i:i + 3000]), dtype=np.uint8))
            names.append(_piece_hashes(sums, np.r_[0, ends[:-1]], ends))
        name = np.concatenate(names).view(np.int64)
        order = np.lexsort((first, name, key))
        key, name, first, final = key[order], name[order], first[order], final[order]
        fresh = np.r_[True, (key[1:] != key[:-1]) | (name[1:] != name[:-1])]
        final = np.maximum.reduceat(final, np.flatnonzero(fresh))
        order, key, name, first = order[fresh], key[fresh], name[fresh], first[fresh]
        pieces = [listed[i] for i in order.tolist()]
        windows = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) - length + 1
        begins = np.cumsum(windows) - windows
        least = np.repeat(first, windows)
        # A key with one distinct piece has nothing to be merged with.
        starts = np.r_[True, key[1:] != key[:-1]]
        several = np.flatnonzero(~(starts & np.r_[starts[1:], True]))
        shards, held, size, offsets, base = [], [], 0, [], 0
        for i in several:
            offsets.append(base)
            held.append(pieces[i] + b"\xff")
            size += len(held[-1])
            base += len(held[-1])
            if size >= _SHARD:
                shards.append(np.frombuffer(b"".join(held), dtype=np.uint8))
                held, size = [], 0
        if held:
            shards.append(np.frombuffer(b"".join(held), dtype=np.uint8))
        if shards:
            at, interval = merged_intervals(shards, length)
            owner = np.searchsorted(offsets, at, side="right") - 1
            inner = at - np.array(offsets)[owner]
            owner = several[owner]
            whole = inner < windows[owner]  # not past the piece's last full window
            spot, interval = (begins[owner] + inner)[whole], interval[whole]
            if len(spot):
                heads = np.flatnonzero(np.r_[True, interval[1:] != interval[:-1]])
                smallest = np.minimum.reduceat(least[spot], heads)
                least[spot] = np.repeat(smallest, np.diff(np.r_[heads, len(spot)]))
        # Pieces whose every holder has all their windows first take nothing away.
        useful = np.minimum.reduceat(least, begins) < final
        change = np.r_[True, least[1:] != least[:-1]]
        change[begins] = True
        runs = np.flatnonzero(change & np.repeat(useful, windows))
        owner = np.searchsorted(begins, runs, side="right") - 1
        lists = np.r_[np.searchsorted(owner, np.flatnonzero(useful)), len(runs)].astype(np.int32)
        return pa.table({"key": pa.array(key[useful]), "hash": pa.array(name[useful]),
                         "starts": pa.ListArray.from_arrays(pa.array(lists), pa.array((runs - begins[owner]).astype(np.int32))),
                         "ids": pa.ListArray.from_arrays(pa.array(lists), pa.array(least[runs]))})

    return run


def _run_lister(length: int, repeated, crowded: np.ndarray, single: bool = False):
    """Where a document's repeated runs start, and the piece of each.

    Those of ``crowded`` keys are left out, or with ``single`` they alone are listed, window by window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(repeated.value, dtype=np.uint8)
        for part, texts in tables.pieces(batches):
            runs = _Runs(texts, length)
            if single:
                runs.keep(runs.among(crowded))
                runs.part()
            else:
                runs.keep(_hit(bits, runs.key) & ~runs.among(crowded))
            at = pa.array(runs.text)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(at), part.column(2).take(at), pa.array(_short(runs.key)),
                pa.array(runs.piece_hashes().view(np.int64)),
                pa.array((runs.first - runs.begins[runs.text]).astype(np.int32)),
                pa.array((runs.last - runs.first + 1).astype(np.int32))], ["id", "row", "key", "hash", "start", "windows"])

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with text ``length`` bytes or more that loses some of them.

    Columns: ``row`` (hash of id and text) and ``spans``, the byte ranges to
    remove, in order and apart.  Ids are integers.  Documents without an id
    neither lose bytes nor take them from others; equal ids do not count as
    smaller, so repeated rows keep what only they share.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    source = docs.where(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= length)).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(20, max(0, (total // (10 * _KEYS_PER_BUCKET)).bit_length()))
    keys = source.mapInArrow(_key_lister(length, bucket_bits), "bucket int, keys binary, often binary") \
        .groupBy("bucket").applyInArrow(_repeats(bucket_bits, _CROWD), "bucket int, bits binary, crowded binary")
    bits = bytearray(1 << (FILTER_BITS - 3))
    size, many = len(bits) >> bucket_bits, bytearray()
    for r in keys.toLocalIterator():
        bits[r.bucket * size:(r.bucket + 1) * size] = r.bits
        many += r.crowded
    crowded = np.zeros(0, dtype=np.uint64)
    if many:  # many runs, but maybe of few distinct pieces
        named = source.mapInArrow(_piece_namer(length, np.sort(np.frombuffer(bytes(many), dtype=np.uint64))), "key long, hash long")
        counts = named.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("pieces")).where(F.col("pieces") > _CROWD)
        crowded = np.sort(np.array([r.key for r in counts.collect()], dtype=np.int64).view(np.uint64))
    repeated = spark.sparkContext.broadcast(bytes(bits))

    buckets = 1 + total // _BYTES_PER_BUCKET
    earliest = source.mapInArrow(_piece_lister(length, repeated, buckets, crowded),
                                 "bucket int, key int, first_id long, last_id long, piece binary") \
        .groupBy("bucket").applyInArrow(_earliest(length), "key int, hash long, starts array<int>, ids array<long>")
    placed = "id long, row long, key int, hash long, start int, windows int"
    runs = source.mapInArrow(_run_lister(length, repeated, crowded), placed)
    if len(crowded):
        single = source.mapInArrow(_run_lister(length, repeated, crowded, single=True), placed)
        least = single.groupBy("key", "hash").agg(F.min("id").alias("first"), F.max("id").alias("final")).where("first < final") \
            .select("key", "hash", F.array(F.lit(0)).alias("starts"), F.array("first").alias("ids")).checkpoint(eager=True)
        earliest = earliest.unionByName(least)
        runs = runs.unionByName(bloom.possible(single, F.col("hash"), least, F.col("hash"), least.count()))
    parts = runs.join(earliest, ["key", "hash"]).where(F.exists("ids", lambda i: i < F.col("id"))).select(
        "row", "id", "start", "windows", F.posexplode("ids").alias("k", "earlier"), "starts") \
        .where(F.col("earlier") < F.col("id"))
    stop = F.coalesce(F.get("starts", F.col("k") + 1), F.col("windows"))
    spans = parts.select("row", F.struct(
        (F.col("start") + F.get("starts", F.col("k"))).alias("start"), (F.col("start") + stop - 1 + length).alias("end")).alias("span"))
    return spans.groupBy("row").agg(_joined(F.array_sort(F.collect_set("span"))).alias("spans"))


def _joined(ordered: Column) -> Column:
    """Ranges that overlap or touch become one."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(acc: Column, s: Column) -> Column:
        last = acc["last"]
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(last.isNull(), F.struct(acc["done"].alias("done"), s.alias("last"))) \
            .when(s["start"] <= last["end"], F.struct(acc["done"].alias("done"), longer.alias("last"))) \
            .otherwise(F.struct(F.concat(acc["done"], F.array(last)).alias("done"), s.alias("last")))

    start = F.struct(none.alias("done"), F.lit(None).cast("struct<start:int,end:int>").alias("last"))
    return F.aggregate(ordered, start, add, lambda acc: F.concat(acc["done"], F.array(acc["last"])))


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A null text is taken as empty; see :func:`repeated_spans` for the rest.  What
    is kept may be cut within a character.
    """
    checkpoint_dir(docs.sparkSession)
    spans = repeated_spans(docs, length, id_col, text_col).checkpoint(eager=True)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes"),
                         F.xxhash64(id_col, text_col).alias("row"))
    # Only documents that lose something travel to meet their spans.
    sorted_out = bloom.marked(source, F.col("row"), spans, F.col("row"), spans.count(), "touched")
    none = F.array().cast("array<struct<start:int,end:int>>")
    whole = sorted_out.where("not touched").select("id", "bytes", none.alias("spans"))
    cut = sorted_out.where("touched").join(spans, "row", "left").select("id", "bytes", F.coalesce("spans", none).alias("spans"))
    start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("out"))
    data = F.col("bytes")
    kept = F.aggregate("spans", start, lambda acc, s: F.struct(
        s["end"].alias("at"), F.concat(acc["out"], F.substr(data, acc["at"] + 1, s["start"] - acc["at"])).alias("out")),
        lambda acc: F.concat(acc["out"], F.substr(data, acc["at"] + 1)))
    return whole.withColumn("kept", data).unionByName(cut.withColumn("kept", kept)).select(
        F.col("id").alias(id_col), F.octet_length("bytes").cast("long").alias("n_bytes"), "spans", "kept")


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what it keeps."""
    out = without_repeats(tables.read(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
