"""A blocked Bloom filter in plain column expressions, for use before an exact join.

All bits of a key lie in one block of 256 bits: one row of a small table that is
broadcast.  The number of blocks never exceeds ``MAX_BLOCKS``, about 8 MB; a filter
for more keys than it was made for lets more rows pass and loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 17
BITS_PER_KEY = 16
_WORDS = 4  # 64-bit words of a block; each key sets two bits in each


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(blocks)).cast("int")


def _masks(key: Column) -> list[Column]:
    """The bits of a key: each takes six bits of one hash as its place."""
    bits = F.xxhash64(key, F.lit(2))

    def bit(i: int) -> Column:
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(_WORDS)]


def marked(rows: DataFrame, key: Column, listed: DataFrame, listed_key: Column, count: int, out: str) -> DataFrame:
    """Add ``out``: whether the row's key may be among the ``listed`` ones, of which there are ``count``."""
    blocks = 1
    while blocks < MAX_BLOCKS and blocks * 64 * _WORDS < count * BITS_PER_KEY:
        blocks *= 2
    words = [f"_bloom_{i}" for i in range(_WORDS)]
    bits = listed.select(_block(listed_key, blocks).alias("_bloom"), *[m.alias(w) for w, m in zip(words, _masks(listed_key))]) \
        .groupBy("_bloom").agg(*[F.bit_or(w).alias(w) for w in words])
    passes = F.lit(True)
    for word, mask in zip(words, _masks(key)):
        passes = passes & (F.col(word).bitwiseAND(mask) == mask)
    return rows.withColumn("_bloom", _block(key, blocks)).join(F.broadcast(bits), "_bloom", "left") \
        .withColumn(out, F.coalesce(passes, F.lit(False))).drop("_bloom", *words)


def possible(rows: DataFrame, key: Column, listed: DataFrame, listed_key: Column, count: int) -> DataFrame:
    """The ``rows`` whose key may be among the ``listed`` ones, of which there are ``count``."""
    return marked(rows, key, listed, listed_key, count, "_listed").where("_listed").drop("_listed")
