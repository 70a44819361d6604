"""Reading numbers the way position files write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent.  Anything else
# ('N/A', '-', '1,234.56', '(12.50)', 'inf', '') reads as null.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal_text(text: Column, data_type: str = "double") -> Column:
    """Trim spaces and cast to ``data_type`` when the text is a plain decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast(data_type))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when either is null or the denominator is 0."""
    return F.when(denominator != F.lit(0), numerator / denominator)
