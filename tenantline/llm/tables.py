"""Input tables of the text jobs, and the loop that feeds texts to Python in bounded pieces."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from tenantline.session import checkpoint_dir

#: Characters of text that a task works on at a time; numpy is fastest while its arrays fit a core's cache.
PIECE_CHARS = 200_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(rows: DataFrame) -> DataFrame:
    """``rows`` written beside the checkpoints and read again, for loops that join their own result.

    A checkpoint keeps the size that its plan was estimated at.  Joins multiply
    such estimates, so in a loop their digits double each round until they fill the
    driver's memory.  A table that was read has the size of its files.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_id(kind: DataType, others: str) -> StructType:
    """A result schema: ``id`` of the given type, which may hold whole rows, then ``others``."""
    return StructType([StructField("id", kind), *StructType.fromDDL(others).fields])


def pieces(batches: Iterator[pa.RecordBatch], column: int = 1,
           chars: int = PIECE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut Arrow batches so that the texts of each piece hold about ``chars`` characters.

    Yields each piece with its texts as Python strings.  A text longer than
    ``chars`` forms a piece of its own; no text is cut.
    """
    import pyarrow.compute as pc

    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, n in enumerate(lengths):
            if held and held + n > chars:
                part = batch.slice(start, i - start)
                yield part, part.column(column).to_pylist()
                start, held = i, 0
            held += int(n)
        if start < batch.num_rows:
            part = batch.slice(start)
            yield part, part.column(column).to_pylist()
