"""The shared plan of one run over a folder of input tables.

A ``Run`` builds each intermediate relation once, lazily, as a DataFrame:
classified files, typed lines, file outcomes, ingested rows, the position
store after ingestion, monthly prices and priced positions.  Queries compose
them.  Which files load is decided once, when a query first asks, and written
to the shared folder (one row per file); everything else stays lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.functions.text import empty_to_null
from fundrecon.operators import attribution, breaks, lines, load_plan, positions, prices
from fundrecon.operators import performance
from fundrecon.schemas import INGESTED_COLUMNS, POSITION_FIELDS
from fundrecon.sources.shared import written
from fundrecon.sources.tables import Tables, load_tables


class Run:
    def __init__(self, tables: Tables):
        self.tables = tables

    # files and lines ---------------------------------------------------
    @cached_property
    def classified_files(self) -> DataFrame:
        listing = self.tables.landing_files.select("file_path", "landed_at", "modified_at")
        return attribution.classify_files(listing, self.tables.fund_layouts)

    @cached_property
    def scanned_lines(self) -> DataFrame:
        return lines.scan_position_lines(self.tables.holding_lines)

    @cached_property
    def decided_files(self) -> DataFrame:
        """Every landing file as classified, with its outcome and first_conflict_file."""
        files = self.classified_files
        outcomes = load_plan.plan_file_loads(
            files.select("file_path", "status", "fund", "year", "month", F.col("landed_at").alias("arrival")),
            self.tables.holding_lines.select("file_path", empty_to_null(F.col("symbol")).alias("symbol")),
            self.tables.stored_positions.select("fund", "year", "month", "symbol"))
        return written(files.join(outcomes, "file_path"), "decided-files")

    @cached_property
    def ingested(self) -> DataFrame:
        loaded = (self.decided_files.filter(F.col("outcome") == F.lit("loaded"))
                  .select("file_path", "fund", "report_date", "report_epoch", "year", "month"))
        rows = self.scanned_lines.join(loaded, "file_path")
        return rows.select(F.col("file_path").alias("source_file"),
                           *[c for c in INGESTED_COLUMNS if c != "source_file"])

    @cached_property
    def positions(self) -> DataFrame:
        return positions.append_positions(self.tables.stored_positions, self.ingested)

    @cached_property
    def positions_with_uid(self) -> DataFrame:
        return positions.append_positions(self.tables.stored_positions, self.ingested, lineage=True)

    # prices ------------------------------------------------------------
    @cached_property
    def unified(self) -> DataFrame:
        return prices.unified_prices(self.tables.bond_ticks, self.tables.equity_ticks)

    @cached_property
    def monthly_with_dates(self) -> DataFrame:
        return prices.monthly_prices(self.unified, with_dates=True)

    @cached_property
    def monthly(self) -> DataFrame:
        return prices.monthly_prices(self.unified)

    # positions against prices -------------------------------------------
    @cached_property
    def priced(self) -> DataFrame:
        return positions.priced_positions(self.positions, self.monthly)

    @cached_property
    def breaks(self) -> DataFrame:
        return breaks.price_breaks(self.positions, self.monthly)

    @cached_property
    def valuation(self) -> DataFrame:
        return performance.fund_valuation(self.priced)

    @cached_property
    def returns(self) -> DataFrame:
        return performance.fund_returns(self.valuation)

    def incoming_keys(self) -> DataFrame:
        """Lines of valid files with their file's fund and period."""
        ok = (self.classified_files.filter(F.col("status") == F.lit("ok"))
              .select("file_path", "fund", "year", "month"))
        return self.scanned_lines.join(ok, "file_path").select("file_path", "fund", "year", "month",
                                                               *POSITION_FIELDS)


_RUNS: dict = {}


def run_for(spark: SparkSession, folder: str, refresh: bool = False) -> Run:
    """The Run of ``folder`` in this application.

    It keeps the file listing and the load decision of its first use; ``refresh`` starts
    anew after the folder's tables have changed.
    """
    key = (spark.sparkContext.applicationId, folder)
    if refresh or key not in _RUNS:
        _RUNS[key] = Run(load_tables(spark, folder))
    return _RUNS[key]
