"""Jobs that value funds and rank their returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundrecon.operators import holdings, performance
from fundrecon.operators.daily_value import daily_fund_value as _daily_fund_value
from fundrecon.operators.late_files import file_values, late_file_impact as _impact
from fundrecon.plans.run import run_for


def fund_valuation(spark: SparkSession, folder: str) -> DataFrame:
    return run_for(spark, folder).valuation


def fund_returns(spark: SparkSession, folder: str) -> DataFrame:
    return run_for(spark, folder).returns


def best_fund_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return performance.best_fund_per_month(run_for(spark, folder).returns)


def daily_fund_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each fund's value on every price day between its month-end reports."""
    run = run_for(spark, folder)
    return _daily_fund_value(run.positions, run.unified)


def fund_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every two funds' portfolios is the same each month."""
    return holdings.fund_overlap(run_for(spark, folder).priced)


def fund_rank_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return performance.fund_rank_per_month(run_for(spark, folder).returns)


def best_fund_counts(spark: SparkSession, folder: str) -> DataFrame:
    return performance.best_fund_counts(run_for(spark, folder).returns)


def cumulative_fund_return(spark: SparkSession, folder: str) -> DataFrame:
    return performance.cumulative_fund_return(run_for(spark, folder).returns)


def rolling_three_month_return(spark: SparkSession, folder: str) -> DataFrame:
    return performance.rolling_three_month_return(run_for(spark, folder).returns)


def fund_return_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return performance.fund_return_volatility(run_for(spark, folder).returns)


def fund_returns_reported_value(spark: SparkSession, folder: str) -> DataFrame:
    return performance.fund_returns_reported_value(run_for(spark, folder).positions)


def position_contribution(spark: SparkSession, folder: str) -> DataFrame:
    run = run_for(spark, folder)
    return performance.position_contribution(run.priced, run.valuation)


def asset_class_returns(spark: SparkSession, folder: str) -> DataFrame:
    return performance.asset_class_returns(run_for(spark, folder).priced)


def holdings_by_asset_class(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.holdings_by_asset_class(run_for(spark, folder).positions)


def top_holdings_per_fund_month(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.top_holdings_per_fund_month(run_for(spark, folder).priced)


def instrument_ownership(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.instrument_ownership(run_for(spark, folder).positions)


def position_changes(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.position_changes(run_for(spark, folder).positions)


def missing_fund_reports(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.missing_fund_reports(run_for(spark, folder).positions)


def approx_distinct_instruments_per_fund(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.approx_distinct_instruments_per_fund(run_for(spark, folder).positions)


def approx_top_held_instruments(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.approx_top_held_instruments(run_for(spark, folder).positions)


def late_file_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Months already reported that changed in the next report because files arrived late."""
    run = run_for(spark, folder)
    return _impact(file_values(run.tables.stored_positions, run.ingested, run.monthly), run.decided_files,
                   run.tables.table("report_runs"))
