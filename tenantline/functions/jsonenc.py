"""JSON encoders for rows of any schema, as JVM-side column expressions.

Three record encodings are offered, matching what export receivers accept:

* :func:`record_json`      - object keyed by column name, nulls kept
  (or left out with ``keep_nulls=False``);
* :func:`positional_json`  - keys ``field0, field1, ...``; numbers bare, every
  other value (null included) a quoted string;
* :func:`json_array`       - records joined, in order, into one JSON array.

Timestamps are written as ISO-8601 with microseconds so a parsed value is
the same instant as the stored one; decimals keep their scale; NaN and the
infinities become strings, as JSON has no literal for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "dateFormat": DATE_FORMAT,
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def json_options(keep_nulls: bool = True) -> dict[str, str]:
    """``to_json`` options shared by every encoder."""
    return {**_OPTIONS, "ignoreNullFields": "false" if keep_nulls else "true"}


def key_names(columns: Sequence[str], names: Sequence[str | None] | None,
              fallback: str) -> list[str]:
    """Output keys: the given name where present, else ``<fallback><position>``."""
    names = list(names or [])
    out = []
    for i, c in enumerate(columns):
        given = names[i] if i < len(names) else None
        out.append(given if given is not None else f"{fallback}{i}")
    return out


def record_json(df: DataFrame, columns: Sequence[str] | None = None,
                names: Sequence[str | None] | None = None, keep_nulls: bool = True,
                unnamed_prefix: str = "f") -> Column:
    """One JSON object per row.

    ``columns`` selects and orders the encoded columns (default: all, in table
    order).  ``names`` renames them positionally; a missing or null name
    becomes ``<unnamed_prefix><position>``.  Without ``names`` the stored
    column names are the keys.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    keys = cols if names is None else key_names(cols, names, unnamed_prefix)
    fields = [F.col(f"`{c}`").alias(k) for c, k in zip(cols, keys)]
    return F.to_json(F.struct(*fields), json_options(keep_nulls))


def value_json(col: Column) -> Column:
    """JSON text of a single value (string quoted and escaped, null as ``null``)."""
    arr = F.to_json(F.array(col), json_options(True))
    return F.substring(arr, F.lit(2), F.length(arr) - F.lit(2))


def _as_text(field: T.StructField) -> Column:
    """Text of a non-numeric value for the positional encoding."""
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, (T.TimestampType,)):
        return F.date_format(c, TIMESTAMP_FORMAT)
    if isinstance(dt, T.TimestampNTZType):
        return F.date_format(c, TIMESTAMP_NTZ_FORMAT)
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c, json_options(True))
    if isinstance(dt, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def _positional_value(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    null_text = F.lit('"null"')
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        special = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
        return (F.when(c.isNull(), null_text)
                .when(special, value_json(c.cast("string")))
                .otherwise(c.cast("string")))
    if isinstance(dt, _NUMERIC):
        return F.coalesce(c.cast("string"), null_text)
    return F.when(c.isNull(), null_text).otherwise(value_json(_as_text(field)))


def positional_json(df: DataFrame, prefix: str = "field") -> Column:
    """``{"field0": ..., "field1": ...}``: numbers bare, all else quoted text.

    Non-null integers, decimals and doubles are bare numbers (NaN and the
    infinities are strings); booleans, timestamps, nested values and every
    null become JSON strings (``"true"``, ISO text, JSON text, ``"null"``).
    Strings are escaped, so the output is always valid JSON.
    """
    parts = []
    for i, field in enumerate(df.schema.fields):
        parts.append(F.concat(F.lit(f'"{prefix}{i}":'), _positional_value(field)))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def json_array(records: Column) -> Column:
    """Join an array of JSON texts into one JSON array text, keeping order.

    ``to_json`` on an array of JSON strings would quote each record again, so
    the records are joined as text.
    """
    return F.concat(F.lit("["), F.array_join(records, ","), F.lit("]"))


def ordered_json_array(sort_struct: Column) -> Column:
    """Aggregate: JSON array of the group's ``json`` field, ordered by the struct.

    ``sort_struct`` is a struct whose leading fields are the sort keys and
    whose last field is named ``json``; the group's records are sorted by the
    whole struct and their JSON texts joined.
    """
    ordered = F.array_sort(F.collect_list(sort_struct))
    return json_array(F.transform(ordered, lambda s: s["json"]))
