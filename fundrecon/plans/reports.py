"""The two monthly reports, written as headed CSV folders.

Both read the position store and both price feeds in full.  The priced
positions they share are persisted for the pair and released afterwards;
the best-fund report is written only if the reconciliation report was.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundrecon.operators import breaks, performance
from fundrecon.operators.positions import priced_positions
from fundrecon.operators.prices import monthly_prices, unified_prices
from fundrecon.schemas import BEST_FUND_HEADINGS, RECONCILIATION_HEADINGS
from fundrecon.sources.reports import read_csv_report, write_csv_report
from fundrecon.sources.store import ParquetPositionStore

RECONCILIATION_SCHEMA = T.StructType([
    T.StructField("fund", T.StringType()), T.StructField("asset_class", T.StringType()),
    T.StructField("instrument_id", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("price_break", T.DoubleType())])
BEST_FUND_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("fund", T.StringType()), T.StructField("rate_of_return", T.DoubleType())])


def reconciliation_rows(positions: DataFrame, monthly: DataFrame) -> DataFrame:
    return breaks.price_breaks(positions, monthly)


def best_fund_rows(positions: DataFrame, monthly: DataFrame) -> DataFrame:
    priced = priced_positions(positions, monthly)
    return performance.best_fund_per_month(performance.fund_returns(performance.fund_valuation(priced)))


def write_reports(positions: DataFrame, monthly: DataFrame, reconciliation_dest: str,
                  best_fund_dest: str) -> None:
    """Write the reconciliation report, then (only if it succeeded) the best-fund report."""
    priced = priced_positions(positions, monthly).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        recon = priced.select(*breaks.BREAK_COLUMNS[:-1], (priced["price"] - priced["eom_price"])
                              .alias("price_break"))
        write_csv_report(recon, reconciliation_dest, RECONCILIATION_HEADINGS)
        best = performance.best_fund_per_month(
            performance.fund_returns(performance.fund_valuation(priced)))
        write_csv_report(best, best_fund_dest, BEST_FUND_HEADINGS)
    finally:
        priced.unpersist()


def month_end_reports(spark: SparkSession, store_path: str, bond_ticks_path: str, equity_ticks_path: str,
                      reconciliation_dest: str, best_fund_dest: str) -> DataFrame:
    """Write both reports from the position store and price feeds at these paths.

    Returns what the written folders hold: rows and funds per report, year and month.
    """
    feeds = unified_prices(spark.read.parquet(bond_ticks_path), spark.read.parquet(equity_ticks_path))
    write_reports(ParquetPositionStore(spark, store_path).read(), monthly_prices(feeds),
                  reconciliation_dest, best_fund_dest)
    held = [read_csv_report(spark, dest, headings, schema).select(F.lit(name).alias("report"), "year", "month", "fund")
            for name, dest, headings, schema in (
                ("pricing_reconciliation", reconciliation_dest, RECONCILIATION_HEADINGS, RECONCILIATION_SCHEMA),
                ("top_performing_fund", best_fund_dest, BEST_FUND_HEADINGS, BEST_FUND_SCHEMA))]
    return held[0].unionByName(held[1]).groupBy("report", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fund").alias("n_funds"))
