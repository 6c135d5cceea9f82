"""Projections, filters and orderings over the tenant table.

All of these are plain DataFrame expressions: equality and time bounds on
stored columns reach the Parquet scan as pushed filters, and projections
prune the columns read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantline.operators.sequence import number_within



def resolve_columns(df: DataFrame, names: Sequence[str] | str) -> list[str]:
    """Map requested names to stored names, ignoring case; ``'*'`` is every column.

    Raises ``ValueError`` for a name that is not a column.  A name listed twice
    is returned twice.
    """
    if isinstance(names, str):
        names = [n.strip() for n in names.split(",")] if names.strip() != "*" else ["*"]
    lookup = {c.lower(): c for c in df.columns}
    out: list[str] = []
    for n in names:
        if n == "*":
            out.extend(df.columns)
        elif n.lower() in lookup:
            out.append(lookup[n.lower()])
        else:
            raise ValueError(f"unknown column: {n}")
    return out


def project_columns(df: DataFrame, names: Sequence[str] | str) -> DataFrame:
    """The listed columns in listed order (``'*'`` for all), names as stored."""
    return df.select(*[F.col(f"`{c}`") for c in resolve_columns(df, names)])


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


#: More days than lie between any two timestamps.
ALL_DAYS = 4_000_000


def cutoff(as_of: dt.datetime | str | Column, days: int | Column) -> Column:
    """``as_of`` minus ``days`` periods of 24 hours, as a timestamp column.

    Text without a zone offset is read in the session time zone; give an
    offset (``+00:00``) for a fixed instant.  Any number of days is allowed: one
    that reaches beyond all timestamps gives a cutoff before them.
    """
    base = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    n = F.greatest(F.least((days if isinstance(days, Column) else F.lit(days)).cast("long"), F.lit(ALL_DAYS)), F.lit(-ALL_DAYS))
    return F.timestamp_micros(F.unix_micros(base) - n * 86_400_000_000)


def recent_changes(df: DataFrame, days: int = 7, as_of: dt.datetime | str | Column | None = None,
                   changed: str = "updated_at") -> DataFrame:
    """Rows changed at or after ``as_of - days``; rows after ``as_of`` are kept.

    ``as_of`` defaults to the current time.  Null change times never qualify.
    """
    base = F.current_timestamp() if as_of is None else as_of
    return df.where(F.col(changed) >= cutoff(base, days))


def late_rows(df: DataFrame, max_lag_s: float = 3600.0, changed: str = "updated_at",
              landed: str = "ingested_at", key: str = "tenant_id") -> DataFrame:
    """Rows that landed more than ``max_lag_s`` seconds after their change time."""
    lag = (F.unix_micros(F.col(landed)) - F.unix_micros(F.col(changed))) / F.lit(1_000_000.0)
    return (df.select("id", key, "version", changed, landed, lag.alias("lag_s"))
            .where(F.col("lag_s") > F.lit(float(max_lag_s))))


def unreachable_rows(df: DataFrame, key: str = "tenant_id") -> DataFrame:
    """Rows that no lookup can export: requests name tenants by ASCII letters, digits and hyphens.

    ``reason`` is ``no_tenant`` for a null key, ``invalid_key`` for one with other
    characters or none.  Repeated rows stay.
    """
    reason = F.when(F.col(key).isNull(), "no_tenant").when(~F.col(key).rlike(r"\A[A-Za-z0-9-]+\z"), "invalid_key")
    return df.select("id", key, "version", "ingested_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def sort_spec(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort expressions for ``(name, descending)`` pairs; null is the smallest value."""
    out = []
    for name, desc in keys:
        c = F.col(f"`{name}`")
        out.append(c.desc_nulls_last() if desc else c.asc_nulls_first())
    return out


def order_by(df: DataFrame, keys: Sequence[tuple[str, bool]], out: str = "seq") -> DataFrame:
    """Every row with its 1-based position in the stated order.

    The global numbering is distributed (range partitions plus per-partition
    offsets); it never gathers the table into one task.
    """
    numbered = number_within(df, [], sort_spec(df, keys), out="_tl_pos")
    return numbered.select((F.col("_tl_pos") + 1).cast("bigint").alias(out),
                           *[F.col(f"`{c}`") for c in df.columns])


def limit_top_k(df: DataFrame, keys: Sequence[tuple[str, bool]], k: int,
                out: str = "rank") -> DataFrame:
    """The first ``k`` rows in the stated order with their rank ``1..k``.

    Every partition is sorted where it is and passes on its own first ``k`` rows;
    only those are shuffled, put in order and numbered, range by range.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    if k == 0:
        return df.limit(0).select(F.lit(0).alias(out), *[F.col(f"`{c}`") for c in df.columns])
    # Ids count the rows of each partition in their lower 33 bits.
    place = F.col("_tl_row").bitwiseAND(F.lit((1 << 33) - 1))
    candidates = df.sortWithinPartitions(*sort_spec(df, keys)).withColumn("_tl_row", F.monotonically_increasing_id()) \
        .where(place < k).drop("_tl_row")
    ranked = order_by(candidates, keys, out).where(F.col(out) <= k)
    return ranked.select(F.col(out).cast("int").alias(out), *[F.col(f"`{c}`") for c in df.columns])
