"""The input tables of a run, read lazily from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("fund_layouts", "landing_files", "holding_lines", "bond_ticks",
               "equity_ticks", "stored_positions")


@dataclass
class Tables:
    """Fund registry, landing folder listing, raw file lines, price feeds and store.

    ``folder`` holds one ``<name>.parquet`` per table.  Each table is read on
    first use, so a job only scans what it needs and Catalyst prunes columns
    and pushes filters into the scan.
    """

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self._cache[name]

    @property
    def fund_layouts(self) -> DataFrame:
        return self.table("fund_layouts")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def holding_lines(self) -> DataFrame:
        return self.table("holding_lines")

    @property
    def bond_ticks(self) -> DataFrame:
        return self.table("bond_ticks")

    @property
    def equity_ticks(self) -> DataFrame:
        return self.table("equity_ticks")

    @property
    def stored_positions(self) -> DataFrame:
        return self.table("stored_positions")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
