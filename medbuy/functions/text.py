"""Text expressions: stripping, therapeutic class parts, barcodes and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from medbuy.schemas import CANCELLED, CANONICAL_STATUSES

# Leading or trailing white space, Unicode-aware (no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_spaces(c: Column) -> Column:
    """Remove surrounding white space, including Unicode spaces `trim` keeps."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def class_id(c: Column) -> Column:
    """Therapeutic class code: the text before the first '-', unstripped.

    A class without '-' is all code; null stays null.
    """
    return F.substring_index(c, "-", 1)


def class_name(c: Column) -> Column:
    """Therapeutic class name: the text between the first and second '-', stripped.

    Text after a second '-' is dropped; a class without '-' has no name.
    """
    return F.when(c.contains("-"), strip_spaces(F.get(F.split(c, "-"), 1)))


def barcode(c: Column) -> Column:
    """Barcode with surrounding white space stripped; null unless 13 ASCII digits."""
    stripped = strip_spaces(c)
    return F.when(stripped.rlike("^[0-9]{13}$"), stripped)


def _folded(c: Column) -> Column:
    # Only these two letters of the canonical statuses have a decomposed form.
    lower = F.lower(strip_spaces(c))
    return F.replace(F.replace(lower, F.lit("c\u0327"), F.lit("ç")), F.lit("a\u0303"), F.lit("ã"))


def canonical_status(c: Column) -> Column:
    """Map a raw status to its canonical spelling, or null when it is none of them.

    Surrounding white space, letter case and Unicode composition are ignored.
    """
    folded = _folded(c)
    expr = F.lit(None).cast("string")
    for name in reversed(CANONICAL_STATUSES):
        expr = F.when(folded == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr


def is_cancelled_loose(c: Column) -> Column:
    """True when the status reads 'cancelado' after stripping, composing and folding."""
    return F.coalesce(_folded(c) == F.lit(CANCELLED.lower()), F.lit(False))
