"""Any ORDER BY as data: one text per row that sorts like the row.

When many requests ask for different orderings of one table, planning each takes a sort, and jobs,
of its own.  Here an ordering is a short text such as ``3+,5-`` (column 3 ascending, then column 5
descending), and a row's values are written so that plain text order equals their order.  Rows of all
orderings can then be sorted together, whatever the types of their columns.

Null is the smallest value.  Values consist of hexadecimal digits; a space ends what has no fixed
length and sorts before any digit.  Descending order swaps each character for its opposite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPLIT = r"\s*,\s*"
_KEY = r"(?i)\A\s*(\S+?)(?:\s+(ASC|DESC))?\s*\z"
_DIGITS, _OPPOSITE = "0123456789ABCDEF ", "FEDCBA9876543210G"


def ordering(text: Column, columns: list[str]) -> Column:
    """The ordering that sort keys such as ``name, balance DESC`` ask for; null if a column is unknown.

    Names match ignoring case.  A null text asks for no order, the empty ordering.
    """
    names = F.array(*[F.lit(c.lower()) for c in columns])
    keys = F.transform(F.split(F.trim(text), _SPLIT), lambda k: F.struct(
        F.array_position(names, F.lower(F.regexp_extract(k, _KEY, 1))).alias("place"),
        F.when(F.upper(F.regexp_extract(k, _KEY, 2)) == "DESC", "-").otherwise("+").alias("way")))
    return F.when(text.isNull(), "").when(F.forall(keys, lambda k: k["place"] > 0), F.array_join(
        F.transform(keys, lambda k: F.concat((k["place"] - 1).cast("string"), k["way"])), ","))


def _whole(value: Column) -> Column:
    """A long as 16 digits, the smallest first."""
    return F.lpad(F.hex(value.cast("long").bitwiseXOR(F.lit(-2**63))), 16, "0")


def _real(value: Column) -> Column:
    """A double by sign, exponent and 17 digits, which tell any two apart; NaN comes last."""
    size = F.abs(value)
    written = F.format_string("%.16e", size)
    exponent = F.lpad((F.substring_index(written, "e", -1).cast("int") + 500).cast("string"), 3, "0")
    body = F.when(size == 0, "0" * 20).when(size == float("inf"), "9" * 20).otherwise(
        F.concat(exponent, F.replace(F.substring_index(written, "e", 1), F.lit("."), F.lit(""))))
    return F.when(F.isnan(value), "2").when(value < 0, F.concat(F.lit("0"), F.translate(body, "0123456789", "9876543210"))) \
        .otherwise(F.concat(F.lit("1"), body))


def sortable(value: Column, kind: T.DataType) -> Column:
    """A text that sorts like ``value``, null first."""
    if isinstance(kind, T.StringType):
        text = F.concat(F.hex(F.encode(value, "UTF-8")), F.lit(" "))
    elif isinstance(kind, T.BinaryType):
        text = F.concat(F.hex(value), F.lit(" "))
    elif isinstance(kind, T.BooleanType):
        text = value.cast("int").cast("string")
    elif isinstance(kind, T.DateType):
        text = _whole(F.unix_date(value))
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        text = _whole(F.unix_micros(value.cast("timestamp")))
    elif isinstance(kind, (T.FloatType, T.DoubleType)):
        text = _real(value.cast("double"))
    elif isinstance(kind, T.DecimalType):
        below = F.floor(value)  # the rest is not negative, so both parts sort upwards
        rest = ((value - below) * F.lit(10**min(kind.scale, 18)).cast("decimal(19,0)")).cast("long")
        low = F.pmod(below, F.lit(10**18))
        whole = _whole(below) if kind.precision - kind.scale <= 18 else F.concat(_whole((below - low) / 10**18), _whole(low))
        text = F.concat(whole, _whole(rest))
    elif isinstance(kind, T.ArrayType):
        text = F.concat(F.array_join(F.transform(value, lambda x: sortable(x, kind.elementType)), ""), F.lit(" "))
    elif isinstance(kind, T.StructType):
        text = F.concat(*[sortable(value.getField(f.name), f.dataType) for f in kind.fields])
    elif isinstance(kind, T.IntegralType):
        text = _whole(value)
    else:
        raise TypeError(f"{kind.simpleString()} has no order")
    return F.when(value.isNull(), "0").otherwise(F.concat(F.lit("1"), text))


def used_keys(orders: DataFrame, order: str) -> set[str]:
    """The keys, such as ``3+``, that occur in a column of orderings: at most two per column of the table."""
    return {r[0] for r in orders.select(F.explode(F.split(order, ","))).distinct().collect()}


def sort_text(order: Column, rows: DataFrame, used: set[str] | None = None) -> Column:
    """Where a row of ``rows`` stands in the ordering ``order``, as text.

    If it is known which keys are ``used``, the others stay out of the expression.
    """

    def part(key: Column) -> Column:
        found = None
        for i, field in enumerate(rows.schema.fields):
            if isinstance(field.dataType, (T.MapType, T.VariantType)):
                continue  # these have no order
            up = sortable(F.col(f"`{field.name}`"), field.dataType)
            for way, text in (("+", up), ("-", F.translate(up, _DIGITS, _OPPOSITE))):
                if used is not None and f"{i}{way}" not in used:
                    continue
                found = F.when(key == f"{i}{way}", text) if found is None else found.when(key == f"{i}{way}", text)
        return F.lit("") if found is None else found.otherwise("")

    return F.array_join(F.transform(F.split(order, ","), part), "")
