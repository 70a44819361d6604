"""Keys that tie positions to reference prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The asset class whose positions are priced by ticker; every other class,
# including a missing one, is priced by its security identifier.
EQUITY_CLASS = "Equities"


def instrument_id(asset_class: Column, symbol: Column, security_id: Column) -> Column:
    """Symbol for asset class exactly 'Equities', otherwise the security identifier."""
    return F.when(asset_class == F.lit(EQUITY_CLASS), symbol).otherwise(security_id)
