"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are rotated so that their leading coordinates carry most of their
length, which changes no cosine.  Within a label they are put in order of the
first coordinate and cut into tiles; two tiles are compared only if that
coordinate alone allows a link.  Within a pair of tiles the leading dimensions are
multiplied first; the product of what is left is at most the product of the
remaining lengths, and pairs that cannot reach the threshold any more are dropped
before the next dimensions.  What survives is decided by the cosine of the
original vectors in double precision.

Equal vectors count as one with a weight, and a pair of tiles reports counts and
one link per vector, never its pairs, so that large groups of copies stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import graphs, tables
from tenantline.operators.sequence import number_within
from tenantline.session import checkpoint_dir

SIMILARITY = 0.98
TILE = 2048
#: The rotation is fitted on this many vectors at most; it affects speed only.
SAMPLE = 10_000
_STEPS = (8, 16, 32)  # dimensions multiplied before each check
_SLACK = 1e-9
_SOME_PAIRS = 200_000


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Rows scaled by their largest component, so that squares neither overflow nor vanish."""
    out = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return out / np.abs(out).max(axis=1, keepdims=True)


def fit_rotations(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector, its principal axes as columns, strongest first."""
    sample = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow().column(0).combine_chunks()
    lengths = np.diff(sample.offsets.to_numpy())
    out = {}
    for dims in np.unique(lengths):
        x = _matrix(sample.filter(pa.array(lengths == dims)), int(dims))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        out[int(dims)] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return out


def _leader(rotations: dict[int, np.ndarray]):
    """Add ``lead``, the first rotated coordinate of the unit vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = np.diff(vectors.offsets.to_numpy())
            lead = np.zeros(batch.num_rows)
            for dims in np.unique(lengths):
                at = lengths == dims
                x = _matrix(vectors.filter(pa.array(at)), int(dims))
                axis = rotations[int(dims)][:, 0] if int(dims) in rotations else np.eye(1, dims)[0]
                lead[at] = x @ axis / np.linalg.norm(x, axis=1)
            yield batch.append_column("lead", pa.array(lead))

    return run


def _near_pairs(x: np.ndarray, y: np.ndarray, rotation: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of rows of ``x`` and ``y`` whose cosine is ``least`` or more, some at a time."""
    nx, ny = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    u, v = (x / nx[:, None]) @ rotation, (y / ny[:, None]) @ rotation
    dims = x.shape[1]
    steps = [s for s in _STEPS if s < dims]

    def rests(w: np.ndarray) -> dict[int, np.ndarray]:
        return {s: np.sqrt((w[:, s:] ** 2).sum(axis=1)) for s in steps}

    ru, rv = rests(u), rests(v)
    rows = max(1, 1_000_000 // len(y))
    for start in range(0, len(x), rows):
        part = slice(start, start + rows)
        first = steps[0] if steps else dims
        product = u[part, :first] @ v[:, :first].T
        bound = product + np.outer(ru[first][part], rv[first]) if steps else product
        i, j = np.nonzero(bound >= least - _SLACK)
        done = product[i, j]
        i += start
        for a, b in zip(steps, [*steps[1:], None]):
            if b is None:
                break
            keep = np.zeros(len(i), dtype=bool)
            for c in range(0, len(i), _SOME_PAIRS):
                s = slice(c, c + _SOME_PAIRS)
                done[s] += np.einsum("ij,ij->i", u[i[s], a:b], v[j[s], a:b])
                keep[s] = done[s] + ru[b][i[s]] * rv[b][j[s]] >= least - _SLACK
            i, j, done = i[keep], j[keep], done[keep]
        for c in range(0, len(i), _SOME_PAIRS):
            p, q = i[c:c + _SOME_PAIRS], j[c:c + _SOME_PAIRS]
            near = np.einsum("ij,ij->i", x[p], y[q]) / (nx[p] * ny[q]) >= least
            yield p[near], q[near]


def _tile_linker(rotations: dict[int, np.ndarray], least: float):
    """Weighted link counts of two tiles' vectors, and one link to the first of their component."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("seq")
        dims, left, right = (table.column(c)[0].as_py() for c in ("dims", "left", "right"))
        x = _matrix(table.column("vector").combine_chunks(), dims)
        seq, weight = table.column("seq").to_numpy(), table.column("weight").to_numpy().astype(np.float64)
        split = int(np.searchsorted(seq, (left + 1) * TILE))
        rotation = rotations.get(dims, np.eye(dims))
        first, second = (x, x) if left == right else (x[:split], x[split:])
        shift = 0 if left == right else split
        counts, label = np.zeros(len(x)), np.arange(len(x))
        pairs = []
        for i, j in _near_pairs(first, second, rotation, least):
            j = j + shift
            if left == right:
                i, j = i[i < j], j[i < j]
            counts += np.bincount(i, weights=weight[j], minlength=len(x)) + np.bincount(j, weights=weight[i], minlength=len(x))
            pairs.append(np.stack([i, j]))
        if pairs:
            i, j = np.concatenate(pairs, axis=1)
            while True:  # the smallest label spreads, then every label takes its own label's
                before = label.copy()
                np.minimum.at(label, i, before[j])
                np.minimum.at(label, j, before[i])
                label = label[label]
                if (label == before).all():
                    break
        linked = np.flatnonzero(counts)
        return pa.table({"seq": pa.array(seq[linked]), "n": pa.array(counts[linked].astype(np.int64)),
                         "head": pa.array(seq[label[linked]]), "label": table.column("label").take(pa.array(linked)),
                         "dims": table.column("dims").take(pa.array(linked))})

    return run


def similar_vectors(rows: DataFrame, least: float = SIMILARITY, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and length are linked if their cosine is ``least`` or
    more.  Null labels, and vectors that are null, empty or zero or hold a null
    or a value that is not finite, are linked with nothing and kept.  Repeated
    rows are vectors of their own, linked with each other.
    """
    checkpoint_dir(rows.sparkSession)
    source = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0), F.lit(False))
    usable = source.where(sound)
    distinct = usable.groupBy("label", "vector").agg(F.count(F.lit(1)).alias("weight"), F.min("id").alias("id")) \
        .withColumn("dims", F.size("vector"))
    rotations = fit_rotations(usable)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema) + ", lead double"
    ordered = number_within(distinct.mapInArrow(_leader(rotations), schema), ["label", "dims"], [F.col("lead")]) \
        .withColumn("tile", F.floor(F.col("seq") / TILE)).checkpoint(eager=True)

    reach = math.sqrt(2 * (1 - least)) + _SLACK
    tiles = ordered.groupBy("label", "dims", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    later = tiles.select("label", "dims", F.col("tile").alias("right"), F.col("low").alias("from"))
    pairs = tiles.join(later, ["label", "dims"]).where((F.col("right") >= F.col("tile")) & (F.col("from") <= F.col("high") + reach)) \
        .select("label", "dims", F.col("tile").alias("left"), "right")
    sides = pairs.withColumn("tile", F.explode(F.array_distinct(F.array("left", "right"))))
    label = source.schema["label"].dataType.simpleString()
    found = ordered.join(sides, ["label", "dims", "tile"]).select("label", "dims", "left", "right", "seq", "weight", "vector") \
        .groupBy("label", "dims", "left", "right") \
        .applyInArrow(_tile_linker(rotations, least), f"seq long, n long, head long, label {label}, dims int").checkpoint(eager=True)

    node = F.struct("label", "dims", "seq")
    links = found.where("seq != head").select(node.alias("a"), F.struct("label", "dims", F.col("head").alias("seq")).alias("b"))
    members = graphs.components(links)
    counts = found.groupBy("label", "dims", "seq").agg(F.sum("n").alias("n"))
    placed = ordered.join(counts, ["label", "dims", "seq"], "left").withColumn("node", node) \
        .join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    known = placed.join(smallest, "component").select(
        F.col("label").alias("of"), F.col("vector").alias("same"), (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    linked = usable.join(known, (F.col("label") == F.col("of")) & (F.col("vector") == F.col("same"))) \
        .select("id", "n_links", "component_id")
    alone = source.where(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings within their labels."""
    return similar_vectors(tables.read(spark, folder, "embeddings"))
