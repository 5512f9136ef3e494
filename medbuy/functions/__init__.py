"""Column expressions shared by the operators.

Each helper takes and returns a `Column` built from Spark built-ins only, so
every expression stays inside whole-stage code generation and no row is
handed to a Python worker.
"""

from medbuy.functions.prices import (
    array_mean,
    clean_price,
    is_bad_price,
    parse_price_cells,
)
from medbuy.functions.rates import annual_rate, regional_rate
from medbuy.functions.tax_ids import (
    company_root,
    mask_tax_id,
    strip_tax_id_punctuation,
    tax_id_digits,
)
from medbuy.functions.text import (
    barcode,
    canonical_status,
    class_id,
    class_name,
    is_cancelled_loose,
    strip_spaces,
)

__all__ = [
    "annual_rate",
    "barcode",
    "canonical_status",
    "class_id",
    "class_name",
    "array_mean",
    "clean_price",
    "company_root",
    "is_bad_price",
    "is_cancelled_loose",
    "mask_tax_id",
    "parse_price_cells",
    "regional_rate",
    "strip_spaces",
    "strip_tax_id_punctuation",
    "tax_id_digits",
]
