"""Price-cell expressions.

Sheet prices arrive as text such as `52.15`, `52.15*` (a star marks a
footnote), ` 7 `, `12,5` or a lone `*`. A cell is readable when, after every
star is deleted and surrounding white space is stripped, it is a plain
decimal number with '.' as the decimal point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from medbuy.functions.text import strip_spaces

_PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _unstarred(c: Column) -> Column:
    return strip_spaces(F.translate(c, "*", ""))


def is_bad_price(c: Column) -> Column:
    """True for a non-null cell that does not read as a number; null cells are fine."""
    return F.when(c.isNull(), F.lit(False)).otherwise(~_unstarred(c).rlike(_PLAIN_DECIMAL))


def clean_price(c: Column, strict: bool = False, name: str = "price") -> Column:
    """Read a price cell as a double.

    Null and unreadable cells give null. With `strict`, an unreadable cell
    fails the job with an error naming the column and the raw text.
    """
    text = _unstarred(c)
    value = F.when(text.rlike(_PLAIN_DECIMAL), text.cast("double"))
    if strict:
        message = F.concat(F.lit(f"unreadable {name} cell: '"), c, F.lit("'"))
        value = F.when(is_bad_price(c), F.raise_error(message).cast("double")).otherwise(value)
    return value


def parse_price_cells(names: Sequence[str], strict: bool = False) -> Column:
    """The named price cells of a row read as one array of doubles, in order.

    Each cell is read as `clean_price` reads it. All cells are parsed by one
    `transform` over a single array, so a wide projection carries one
    expression instead of one alias per cell; nested per-cell aliases make
    Spark's constraint inference grow exponentially in plans that join the
    priced orders with themselves.
    """
    cells = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("raw")) for n in names])

    def parse(cell: Column) -> Column:
        text = _unstarred(cell["raw"])
        value = F.when(text.rlike(_PLAIN_DECIMAL), text.cast("double"))
        if strict:
            bad = cell["raw"].isNotNull() & ~text.rlike(_PLAIN_DECIMAL)
            message = F.concat(F.lit("unreadable "), cell["name"], F.lit(" cell: '"), cell["raw"], F.lit("'"))
            value = F.when(bad, F.raise_error(message).cast("double")).otherwise(value)
        return value

    return F.transform(cells, parse)


def array_mean(values: Column) -> Column:
    """Mean of the non-null doubles of an array, added left to right; null when none."""
    present = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(present) > 0, total / F.size(present))
