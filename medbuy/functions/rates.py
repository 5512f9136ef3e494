"""Regional tax and annual adjustment rates as literal map lookups.

Rate tables are small by construction (one entry per region or year), so they
are inlined into the plan as `map` literals instead of being joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rate_map(rates: Mapping, key_type: str) -> Column:
    pairs = []
    for key, rate in rates.items():
        pairs += [F.lit(key).cast(key_type), F.lit(float(rate)).cast("double")]
    return F.create_map(*pairs)


def regional_rate(region: Column, rates: Mapping[str, float]) -> Column:
    """Tax rate of a region by exact name; 0 for a null or unknown region."""
    if not rates:
        return F.lit(0.0)
    return F.coalesce(F.try_element_at(_rate_map(rates, "string"), region), F.lit(0.0))


def annual_rate(year: Column, rates: Mapping[int, float], strict: bool = False) -> Column:
    """Adjustment rate of an order year; null for a null or unlisted year.

    With `strict`, a null or unlisted year fails the job instead.
    """
    rate = (
        F.try_element_at(_rate_map(rates, "int"), year.cast("int"))
        if rates
        else F.lit(None).cast("double")
    )
    if strict:
        message = F.concat(
            F.lit("no annual adjustment rate for year "), F.coalesce(year.cast("string"), F.lit("NULL"))
        )
        rate = F.when(rate.isNull(), F.raise_error(message).cast("double")).otherwise(rate)
    return rate
