"""Positions: the store after ingestion, instrument keys and the price join."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.functions.keys import instrument_id
from fundrecon.schemas import STORE_COLUMNS

JOIN_KEY = ["instrument_id", "year", "month"]


def append_positions(stored: DataFrame, ingested: DataFrame, lineage: bool = False) -> DataFrame:
    """Stored rows (repeats kept) followed by rows ingested from new files.

    With ``lineage`` each row also carries ``position_uid``, a stable identity
    ('store:<row_id>' or '<source_file>#<line_no>') used for reproducible sampling.
    """
    old = stored.select(*STORE_COLUMNS, *(
        [F.concat(F.lit("store:"), F.col("row_id").cast("string")).alias("position_uid")]
        if lineage else []))
    new = ingested.select(*STORE_COLUMNS, *(
        [F.concat(F.col("source_file"), F.lit("#"), F.col("line_no").cast("string"))
         .alias("position_uid")] if lineage else []))
    return old.unionByName(new)


def with_instrument_key(positions: DataFrame) -> DataFrame:
    return positions.withColumn(
        "instrument_id", instrument_id(F.col("asset_class"), F.col("symbol"), F.col("security_id")))


def instrument_key(positions: DataFrame) -> DataFrame:
    return with_instrument_key(positions).select(
        "fund", "year", "month", "asset_class", "symbol", "security_id", "instrument_id")


def join_prices(positions: DataFrame, monthly: DataFrame, how: str = "inner") -> DataFrame:
    """Positions with a non-null key joined to the monthly price of their period.

    Monthly prices hold one row per key, so the join never multiplies
    positions.  Their size grows with instruments x months, so no broadcast is
    forced: each task keeps the prices of its own keys and lets the positions
    pass by, instead of sorting these in memory.  Adaptive execution splits
    skewed position partitions (a few instruments are held by nearly every fund).
    """
    keyed = with_instrument_key(positions)
    if how == "inner":
        keyed = keyed.filter(F.col("instrument_id").isNotNull())
    return keyed.join(monthly.hint("shuffle_hash"), JOIN_KEY, how)


def priced_positions(positions: DataFrame, monthly: DataFrame) -> DataFrame:
    return join_prices(positions, monthly).select(
        "fund", "year", "month", "asset_class", "instrument_id", "price", "quantity",
        "realised_pl", "bom_price", "eom_price")


def spread_nulls(identifier: Column) -> Column:
    """The identifier as a join key; rows without one get keys that no price has.

    Those keys differ by the rows' values, so that cash lines do not all meet in one task.
    """
    return F.coalesce(identifier, F.concat(
        F.lit("\0"), F.pmod(F.xxhash64("fund", "market_value", "realised_pl"), F.lit(4096))))


def _without_price(positions: DataFrame, monthly: DataFrame) -> DataFrame:
    keyed = with_instrument_key(positions).withColumn("_id", spread_nulls(F.col("instrument_id")))
    keys = monthly.select(F.col("instrument_id").alias("_id"), "year", "month")
    return keyed.join(keys, ["_id", "year", "month"], "left_anti").drop("_id")


def unpriced_positions(positions: DataFrame, monthly: DataFrame) -> DataFrame:
    """Positions the price join drops, with the reason."""
    return (_without_price(positions, monthly)
            .select("fund", "year", "month", "asset_class", "instrument_id", "realised_pl",
                    "market_value",
                    F.when(F.col("instrument_id").isNull(), F.lit("no_identifier"))
                    .otherwise(F.lit("no_price")).alias("reason")))


def _spelling(identifier: Column) -> Column:
    """An identifier without spaces at its ends and in upper case; null if nothing is left."""
    return F.nullif(F.translate(F.trim(identifier), ascii_lowercase, ascii_uppercase), F.lit(""))


def recoverable_positions(positions: DataFrame, monthly: DataFrame) -> DataFrame:
    """Unpriced positions whose symbol or security identifier is a priced one, spelt differently.

    A match of the symbol goes before one of the security identifier; of several priced
    instruments with one spelling the smallest identifier counts.
    """
    spelt = (monthly.groupBy(_spelling(F.col("instrument_id")).alias("_id"), "year", "month")
             .agg(F.min(F.struct("instrument_id", "eom_price")).alias("match")))
    rows = _without_price(positions, monthly)
    for name in ("symbol", "security_id"):
        rows = (rows.withColumn("_id", spread_nulls(_spelling(F.col(name))))
                .join(spelt.withColumnRenamed("match", f"by_{name}"), ["_id", "year", "month"], "left").drop("_id"))
    match = F.coalesce("by_symbol", "by_security_id")
    return rows.where(match.isNotNull()).select(
        "fund", "year", "month", "asset_class", "symbol", "security_id", "realised_pl",
        match["instrument_id"].alias("matched_id"), match["eom_price"].alias("eom_price"))


def price_coverage_by_month(positions: DataFrame, monthly: DataFrame) -> DataFrame:
    """Positions per month, with an identifier and with a price.

    Positions are counted per instrument before the join, so widely held ones cost one row each.
    """
    held = with_instrument_key(positions).groupBy(*JOIN_KEY).agg(F.count(F.lit(1)).alias("n"))
    keys = monthly.select(*JOIN_KEY, F.lit(True).alias("_priced"))
    agg = held.join(keys, JOIN_KEY, "left").groupBy("year", "month").agg(
        F.sum("n").alias("n_positions"),
        F.coalesce(F.sum(F.when(F.col("instrument_id").isNotNull(), F.col("n"))), F.lit(0)).alias("n_with_id"),
        F.coalesce(F.sum(F.when(F.col("_priced"), F.col("n"))), F.lit(0)).alias("n_priced"))
    return agg.withColumn("coverage", F.col("n_priced") / F.col("n_positions"))


def duplicate_positions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Position keys occurring more than once among incoming and stored rows.

    incoming: fund, year, month, symbol, file_path.  Rows without a symbol are
    exempt from the rule and never counted.
    """
    key = ["fund", "year", "month", "symbol"]
    rows = (incoming.select(*key, F.col("file_path"), F.lit(False).alias("_stored"))
            .unionByName(stored.select(*key, F.lit(None).cast("string").alias("file_path"),
                                       F.lit(True).alias("_stored"))))
    grouped = (rows.filter(F.col("symbol").isNotNull()).groupBy(*key)
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_path").alias("n_files"),
                    F.bool_or("_stored").alias("in_store")))
    return grouped.filter(F.col("n_rows") > 1)
