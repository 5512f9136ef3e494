"""Company tax id (CNPJ) expressions.

The display form is `NN.NNN.NNN/NNNN-NN`. Ids are kept as text so leading
zeros survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_tax_id_punctuation(c: Column) -> Column:
    """Remove every '.', '/' and '-'; any other character, spaces included, stays."""
    return F.translate(c, "./-", "")


def tax_id_digits(c: Column) -> Column:
    """Keep the ASCII digits only; null stays null."""
    return F.regexp_replace(c, "[^0-9]", "")


def mask_tax_id(c: Column) -> Column:
    """Write a tax id as NN.NNN.NNN/NNNN-NN.

    Only ASCII digits count. They are left-padded with '0' to 14; a longer id
    stays longer, its extra digits going to the last group. Empty text gives
    all zeros and null stays null. Masking a masked id changes nothing.
    """
    digits = tax_id_digits(c)
    padded = F.lpad(digits, F.greatest(F.lit(14), F.length(digits)), F.lit("0"))
    return F.regexp_replace(
        padded, r"^([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]*)$", "$1.$2.$3/$4-$5"
    )


def company_root(c: Column) -> Column:
    """First eight digits of a tax id, which identify the company across branches.

    Null when the id is null or has fewer than eight digits.
    """
    digits = tax_id_digits(c)
    return F.when(F.length(digits) >= 8, F.substring(digits, 1, 8))
