"""Near-duplicate documents from bottom-k sketches of one hash function.

1. Each document's distinct word shingles are hashed; the smallest values are its
   sketch.  Documents with equal sets become one node.
2. Inverted lists over each node's ``INDEXED`` smallest values bring similar nodes
   together: of two sets with similarity ``s``, the chance that none of the union's
   smallest values is shared is ``(1 - s) ** INDEXED``, under one in ten million.
3. In short lists the sketch of the union estimates the similarity of every two nodes
   and parts those clearly below the threshold.
4. Long lists come from passages that many documents share.  A document can only be
   similar to others there if most of its own shingles occur in them too; an exact
   count of those leaves the near copies of large groups.
5. What is left of both joins nodes into groups.  Full sets are compared within blocks of a
   group, each with the group's most typical node, so that near copies of one text
   meet without all their pairs.  Nodes still apart then meet those that differ from the
   typical node in the same rare shingles.

Only links proven on full sets count; documents they connect form a component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import bloom, graphs, shingles, tables
from tenantline.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 80
INDEXED = 10
SKETCH = 32
SHORT_LIST = 200
BLOCK = 128
COUNTERS = 1 << 18
COUNTER_ROW = 1 << 10


def _digest(values: np.ndarray) -> bytes:
    """128 bits that stand for a set of hashes."""
    mixed = shingles.mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return np.array([values.sum(dtype=np.uint64) + np.uint64(len(values)),
                     np.bitwise_xor.reduce(mixed) if len(mixed) else np.uint64(0)]).tobytes()


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _sketcher(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in tables.pieces(batches):
            nodes, sizes, sketches = [], [], []
            for values in shingles.shingle_sets(texts, words):
                nodes.append(_digest(values))
                sizes.append(len(values))
                sketches.append(values[:SKETCH])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()), _lists(sketches)],
                ["id", "row", "node", "n", "sketch"])

    return run


def _set_reader(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in tables.pieces(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), _lists(list(shingles.shingle_sets(texts, words)))], ["node", "shingles"])

    return run


def _needed(percent: int) -> int:
    """How many of the union's smallest values two similar sets share, less 5.5 deviations."""
    s = percent / 100
    return math.floor(SKETCH * s - 5.5 * math.sqrt(SKETCH * s * (1 - s)))


def _pair_finder(percent: int):
    """Links that connect what the union sketches of each list do not rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            lengths = np.diff(members.offsets.to_numpy())
            entries = members.flatten()
            nodes, sizes, sketches = entries.field("node"), entries.field("n").to_numpy(), entries.field("sketch")
            starts = np.cumsum(lengths) - lengths
            left, right = [], []
            for size in np.unique(lengths):
                i, j = np.triu_indices(size, 1)
                at = starts[lengths == size][:, None]
                left.append((at + i).ravel())
                right.append((at + j).ravel())
            a, b = np.concatenate(left), np.concatenate(right)
            fits = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
            a, b = a[fits], b[fits]
            # Rows of sketches, short ones padded with values that no other row has.
            counts = np.diff(sketches.offsets.to_numpy())
            grid = np.arange(len(nodes) * SKETCH, dtype=np.uint64).reshape(-1, SKETCH) | np.uint64(0xFFFFFF << 40)
            grid[np.arange(SKETCH) < counts[:, None]] = sketches.flatten().to_numpy().view(np.uint64)
            keep = np.zeros(len(a), dtype=bool)
            for x in range(0, len(a), 50_000):
                p, q = a[x:x + 50_000], b[x:x + 50_000]
                union = np.sort(np.concatenate([grid[p], grid[q]], axis=1), axis=1)
                twice = union[:, 1:] == union[:, :-1]
                distinct = np.cumsum(np.c_[np.ones(len(p), dtype=np.int64), ~twice], axis=1)
                shared = (twice & (distinct[:, 1:] <= SKETCH)).sum(axis=1)
                whole = (counts[p] < SKETCH) & (counts[q] < SKETCH)  # these sketches are the full sets
                union_size = counts[p] + counts[q] - twice.sum(axis=1)
                keep[x:x + 50_000] = np.where(whole, 100 * twice.sum(axis=1) >= percent * union_size, shared >= _needed(percent))
            a, b, head = a[keep], b[keep], np.arange(len(nodes))
            while True:  # the smallest entry spreads, then each takes its own head's
                before = head.copy()
                np.minimum.at(head, a, before[b])
                np.minimum.at(head, b, before[a])
                head = head[head]
                if (head == before).all():
                    break
            linked = np.flatnonzero(head != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(head[linked]))], ["a", "b"])

    return run


def _common(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum()) if len(b) else 0


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = _common(a, b)
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


def _block_linker(percent: int, words: int):
    """The ``component`` of each node of a block, the smallest node its links reach there.

    ``both``: how many shingles the node has in common with the typical one of its group, if there is one.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("typical", "descending"), ("n", "ascending")])
        nodes = table.column("node").to_pylist()
        sets = list(shingles.shingle_sets(table.column("text").to_pylist(), words))
        root = list(range(len(nodes)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i in range(len(nodes)):
            for j in range(i + 1, len(nodes)):
                x, y = find(i), find(j)
                if x != y and _linked(sets[i], sets[j], percent):
                    root[y] = x
        heads: dict[int, bytes] = {}
        for i, node in enumerate(nodes):
            heads[find(i)] = min(node, heads.get(find(i), node))
        both = [_common(x, sets[0]) for x in sets] if table.column("typical")[0].as_py() else [0] * len(sets)
        return pa.table({"both": pa.array(both, pa.int64()), "node": pa.array(nodes, pa.binary()), "component": pa.array([heads[find(i)] for i in range(len(nodes))], pa.binary()),
                         "size": table.column("size")})

    return run


def _shared_sizes(sets: DataFrame) -> DataFrame:
    """``node`` and ``shared``: how many of its shingles other nodes have too."""
    spread = sets.select(F.xxhash64("node").alias("owner"), F.explode("shingles").alias("value"))
    # A value's lone owner is known from the aggregate, so nothing is joined back.
    owners = spread.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.max("owner").alias("owner"))
    alone = owners.where("owners = 1").groupBy("owner").agg(F.count(F.lit(1)).alias("own"))
    return sets.select("node", "n").join(alone, F.xxhash64("node") == F.col("owner"), "left").withColumn(
        "shared", F.col("n") - F.coalesce("own", F.lit(0))).drop("own", "owner")


def _texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``wanted`` nodes with the text of their ``row``."""
    likely = bloom.possible(docs.select("row", "text"), F.col("row"), wanted, F.col("row"), wanted.count())
    return likely.join(wanted, "row").drop("row")


def _sets_of(wanted: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``node``, ``n`` and all ``shingles`` of the ``wanted`` nodes."""
    return _texts_of(wanted.select("node", "row"), docs).select("node", "text").mapInArrow(
        _set_reader(words), "node binary, shingles array<long>").withColumn("n", F.size("shingles").cast("long"))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets share at least ``percent`` hundredths
    of their union.  ``component_id`` is the smallest id a document reaches over
    links, its own included; the document with that id is ``kept``.  Texts that
    are null or have no words are linked with nothing and are kept.  Repeated
    rows are linked like any equal texts; rows without an id follow their
    component, and are kept if it has no id at all.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
    schema = tables.with_id(source.schema["id"].dataType, "row long, node binary, n long, sketch array<long>")
    rows = source.mapInArrow(_sketcher(words), schema) \
        .checkpoint(eager=True)
    nodes = rows.where("n > 0").groupBy("node").agg(F.min(F.struct("row", "n", "sketch")).alias("x")).select("node", "x.*")
    labels = _labels(nodes, source, percent, words)
    placed = rows.select("id", "n", "node").join(labels, "node", "left") \
        .withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "node")))
    smallest = placed.where("n > 0").groupBy(F.col("component").alias("of")).agg(F.min("id").alias("component_id"))
    full = placed.join(smallest, F.col("component") == F.col("of"), "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return full.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                       F.col("id").eqNullSafe(component).alias("kept"))


def _labels(nodes: DataFrame, source: DataFrame, percent: int, words: int) -> DataFrame:
    """``node`` and ``component`` of the nodes that may have a link."""
    lows = nodes.select("node", F.explode(F.slice("sketch", 1, INDEXED)).alias("low"))
    lists = lows.groupBy("low").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    listed = lows.join(lists, "low").checkpoint(eager=True)

    short = listed.where(F.col("members") <= SHORT_LIST).join(nodes.drop("row"), "node") \
        .groupBy("low").agg(F.collect_list(F.struct("node", "n", "sketch")).alias("entries"))
    pairs = short.select("entries").mapInArrow(_pair_finder(percent), "a binary, b binary").distinct()

    crowded = listed.where(F.col("members") > SHORT_LIST)
    crowd = nodes.join(crowded.select("node").distinct(), "node", "left_semi")
    counted = _shared_sizes(_sets_of(crowd, source, words))
    able = counted.where(100 * F.col("shared") >= percent * F.col("n")).select("node").checkpoint(eager=True)
    together = crowded.join(able, "node").select("low", "node")
    heads = together.groupBy("low").agg(F.min("node").alias("head"))
    ties = together.join(heads, "low").where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b"))

    groups = graphs.components(pairs.union(ties.distinct()))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    grouped = groups.join(sizes, "component").withColumnRenamed("component", "group") \
        .join(nodes.select("node", "row", "n"), "node").checkpoint(eager=True)

    blocks = F.ceil(F.col("size") / BLOCK)
    members = grouped.withColumns({"block": F.pmod(F.xxhash64("node"), blocks), "typical": F.lit(False)})
    within = F.col("size") > BLOCK
    crowds = not grouped.where(within).isEmpty()
    if crowds:
        # Counted over all nodes of large groups, so that it bounds what a node shares with any partner.
        large = grouped.where(within)
        held = _shared_sizes(_sets_of(large, source, words)).select("node", "shared").distinct()
        large = large.join(held, "node").checkpoint(eager=True)
        centres = _centres(large, percent)
        members = members.unionByName(large.drop("shared").join(centres, F.col("node") == F.col("centre")).withColumns(
            {"block": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)), "typical": F.lit(True)}).drop("centre"))
    found = _texts_of(members, source).groupBy("group", "block").applyInArrow(
        _block_linker(percent, words), "both long, node binary, component binary, size long").checkpoint(eager=True)
    done = found.where(~within).select("node", "component")
    if not crowds:
        return done
    # Blocks of a group have only its centre in common, so links meet there alone.
    parts = found.where(within).select("node", "component", "both")
    met = parts.join(centres, F.col("node") == F.col("centre")).select("centre", F.col("component").alias("from")).distinct()
    met = met.join(met.groupBy("centre").agg(F.min("from").alias("to")), "centre").select("from", "to")
    joined = parts.join(met, F.col("component") == F.col("from"), "left") \
        .groupBy("node").agg(F.min(F.coalesce("to", "component")).alias("component"), F.max("both").alias("both"))
    return done.union(_remaining(large, joined, source, centres, percent, words))


def _centres(large: DataFrame, percent: int) -> DataFrame:
    """The ``centre`` of each group, its most typical node; it sits in every block.

    It shares most of its shingles, among nodes about as large as the median.  A much longer text is similar
    to none of the others, and all of them would differ from it in thousands of shingles.
    """
    middle = large.groupBy(F.col("group").alias("of")).agg(F.expr("percentile_disc(0.5) within group (order by n)").cast("long").alias("middle"))
    usual = 100 * F.least("n", "middle") >= percent * F.greatest("n", "middle")
    return large.join(middle, F.col("group") == F.col("of")).where(usual).groupBy("group") \
        .agg(F.max(F.struct((F.col("shared") / F.col("n")).alias("part"), "n", "node")).alias("x")).select(F.col("x.node").alias("centre"))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each place occurs among the last bits of a partition's values, ``COUNTER_ROW`` places a row."""
    often = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        often += np.bincount(batch.column(0).flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
    rows = often.reshape(-1, COUNTER_ROW)
    used = np.flatnonzero(rows.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), _lists(list(rows[used]))], ["at", "counts"])


def _add_tallies(table: pa.Table) -> pa.Table:
    counts = table.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, COUNTER_ROW).sum(axis=0)
    return pa.table({"at": table.column("at").slice(0, 1), "counts": _lists([counts])})


def _often(each: DataFrame) -> np.ndarray:
    """How often each of ``COUNTERS`` places occurs in the ``apart`` of all rows."""
    schema = "at long, counts array<long>"
    often = np.zeros((COUNTERS // COUNTER_ROW, COUNTER_ROW), dtype=np.int64)
    for row in each.select("apart").mapInArrow(_tally, schema).groupBy("at").applyInArrow(_add_tallies, schema).collect():
        often[row["at"]] = row["counts"]
    return often.ravel()


def _rare_first(often: np.ndarray):
    """The ``most`` first of each node's ``apart`` with their ``place`` from 1, in one order for all nodes: the rarer first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = batch.column("apart")
            values, ends = apart.flatten().to_numpy(), np.cumsum(np.diff(apart.offsets.to_numpy()))
            firsts = []
            for own, most in zip(np.split(values, ends[:-1]), batch.column("most").to_numpy()):
                firsts.append(own[np.lexsort((own, often[own & (len(often) - 1)]))][:max(0, most)])
            lengths = [len(x) for x in firsts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(np.repeat(np.arange(len(lengths)), lengths))),
                 pa.array(np.concatenate(firsts)), pa.array(np.concatenate([np.arange(1, n + 1) for n in lengths]))],
                ["id", "value", "place"])

    return run


def _differences(placed: DataFrame, source: DataFrame, words: int) -> DataFrame:
    """``value`` and ``place`` of the first ``most`` shingles that a node has and its group's centre hasn't, or the reverse.

    They stand beside the columns of ``placed``.
    How often a value differs is counted in ``COUNTERS`` places by its last bits, so the counts have a fixed size.
    Values that fall together stand further back than they could, which costs time, not links.
    """
    sets = _sets_of(placed, source, words).select("node", "shingles")
    centre = placed.where("node = centre").join(sets, "node").select(F.col("group").alias("of"), F.col("shingles").alias("middle"))
    apart = F.array_union(F.array_except("shingles", "middle"), F.array_except("middle", "shingles"))
    each = placed.select("node", "group", "most", F.struct(*placed.columns).alias("row")).join(sets, "node") \
        .join(centre, F.col("group") == F.col("of")).select("row", "most", apart.alias("apart")).checkpoint(eager=True)
    return each.where("size(apart) > 0").mapInArrow(_rare_first(_often(each)), tables.with_id(
        each.schema["row"].dataType, "value long, place long")).select("id.*", "value", "place")


def _remaining(large: DataFrame, labels: DataFrame, source: DataFrame, centres: DataFrame, percent: int,
               words: int) -> DataFrame:
    """Labels of large groups after the links that their blocks could not show.

    Nodes connected with the group's centre need no link among each other.  Any other node differs
    much from the centre but little from its partners, so it has in common with each of them a number of
    differences from the centre.  With the rare ones first, the first few of both
    must then have one in common.  Copies with edits of their own have none.
    """
    s = percent / 100
    apart = (1 - s) / (1 + s)  # similar sets differ in no more than this part of their sizes' sum
    placed = large.join(labels, "node")
    main = placed.join(centres, F.col("node") == F.col("centre"), "left_semi").select(
        "group", F.col("component").alias("main"), F.col("node").alias("centre"), F.col("n").alias("centre_n"))
    placed = placed.join(main, "group").withColumns({
        "inside": F.col("component") == F.col("main"), "away": F.col("n") + F.col("centre_n") - 2 * F.col("both")}).checkpoint(eager=True)
    final = placed.select("node", "component")
    if placed.where("not inside").isEmpty():
        return final

    # How many differences a node must share with any partner: one outside, and one that has a partner outside.
    least = F.greatest(F.lit(1.0), F.col("away") - F.col("n") * (1 - s) / s)
    outside = F.greatest(least, (F.col("away") - apart * (F.col("n") + F.col("centre_n"))) / 2)
    partner = F.greatest(least, (F.col("away") + apart * (F.col("centre_n") - F.col("n"))) / 2)
    placed = placed.withColumns({"asks": F.when(~F.col("inside"), F.col("away") - F.ceil(outside - 1e-6) + 1).otherwise(0),
                                 "answers": F.col("away") - F.ceil(partner - 1e-6) + 1}) \
        .withColumn("most", F.greatest("asks", "answers"))
    first = _differences(placed, source, words).checkpoint(eager=True)
    asking, asked = first.where("place <= asks").alias("a"), first.where("place <= answers").alias("b")
    # From their first common difference on, both must have as many as the pair needs.
    needed = (F.col("a.away") + F.col("b.away") - apart * (F.col("a.n") + F.col("b.n"))) / 2 - 1e-6
    left = F.least(F.col("a.away") - F.col("a.place"), F.col("b.away") - F.col("b.place")) + 1
    fits = F.least("a.n", "b.n") >= s * F.greatest("a.n", "b.n") - 1e-6
    pairs = asking.join(asked, (F.col("a.group") == F.col("b.group")) & (F.col("a.value") == F.col("b.value")) & (
        F.col("a.component") != F.col("b.component")) & (left >= needed) & fits).select(
            F.col("a.node").alias("a"), F.col("a.component").alias("c"), F.col("b.node").alias("b"), F.col("b.component").alias("d")) \
        .distinct().checkpoint(eager=True)
    if pairs.isEmpty():
        return final
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = _sets_of(placed.select("node", "row").join(asked, "node"), source, words).checkpoint(eager=True)
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    late = pairs.join(left, "a").join(right, "b") \
        .where(100 * common >= percent * (F.size("x") + F.size("y") - common)) \
        .select(F.col("c").alias("a"), F.col("d").alias("b")).distinct().checkpoint(eager=True)
    if late.isEmpty():
        return final
    merged = graphs.components(late).withColumnsRenamed({"node": "from", "component": "to"})
    return final.join(merged, F.col("component") == F.col("from"), "left").select(
        "node", F.coalesce("to", "component").alias("component"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 hundredths of their shingles or more."""
    return near_duplicates(tables.read(spark, folder, "documents"), percent=85)
