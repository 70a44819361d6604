"""Fund valuation, rates of return and rankings.

Valuations are hash aggregations with map-side partial sums, so a fund with
a large share of all lines costs no more than its rows.  Everything after the
valuation runs on one row per fund-month, which grows with funds x months,
not with positions; windows over it partition by fund or by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fundrecon.functions.dates import period_index
from fundrecon.functions.numbers import ratio

PERIOD = ["year", "month"]

# Parts into which a fund-month's positions are dealt when they are joined to its value.
SHARES = 32


def rate_of_return(mv_start, mv_end, realised_pl):
    """(end - start + realised P/L) / start; null if a term is null or start is 0."""
    return ratio(mv_end - mv_start + realised_pl, mv_start)


def fund_valuation(priced: DataFrame, keys=("year", "month", "fund")) -> DataFrame:
    """Start and end value at reference prices and realised P/L per group.

    Both values use the month-end quantity; each sum skips its nulls.
    """
    return priced.groupBy(*keys).agg(
        F.sum(F.col("bom_price") * F.col("quantity")).alias("mv_start"),
        F.sum(F.col("eom_price") * F.col("quantity")).alias("mv_end"),
        F.sum("realised_pl").alias("realised_pl"))


def fund_returns(valuation: DataFrame, keys=("year", "month", "fund")) -> DataFrame:
    return valuation.select(
        *keys,
        rate_of_return(F.col("mv_start"), F.col("mv_end"), F.col("realised_pl")).alias("rate_of_return"))


def _month_rank():
    return Window.partitionBy(*PERIOD).orderBy(F.col("rate_of_return").desc_nulls_last())


def best_fund_per_month(returns: DataFrame) -> DataFrame:
    """The top fund of each month, ties kept; all-null months list every fund."""
    return (returns.withColumn("_rank", F.rank().over(_month_rank()))
            .filter(F.col("_rank") == 1).drop("_rank"))


def fund_rank_per_month(returns: DataFrame) -> DataFrame:
    return returns.select(
        "year", "month", "fund", "rate_of_return",
        F.rank().over(_month_rank()).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy(*PERIOD)).cast("int").alias("n_funds"))


def best_fund_counts(returns: DataFrame) -> DataFrame:
    best = (best_fund_per_month(returns).filter(F.col("rate_of_return").isNotNull())
            .select("year", "month", "fund", F.lit(1).alias("_best")))
    joined = returns.join(best, ["year", "month", "fund"], "left")
    agg = joined.groupBy("fund").agg(
        F.count("rate_of_return").alias("months_reported"),
        F.count("_best").alias("months_best"))
    return agg.withColumn("best_share", ratio(F.col("months_best").cast("double"),
                                              F.col("months_reported").cast("double")))


def _by_fund_period():
    return Window.partitionBy("fund").orderBy("_p")


def cumulative_fund_return(returns: DataFrame) -> DataFrame:
    """Compounded return over the fund's non-null months up to each month."""
    w = _by_fund_period().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(F.lit(1.0) + F.col("rate_of_return")).over(w)
    return (returns.withColumn("_p", period_index(F.col("year"), F.col("month")))
            .select("fund", "year", "month", "rate_of_return",
                    (growth - F.lit(1.0)).alias("cumulative_return")))


def rolling_three_month_return(returns: DataFrame) -> DataFrame:
    """(1 + r0)(1 + r1)(1 + r2) - 1 over this and the two preceding calendar months."""
    w = _by_fund_period()
    df = returns.withColumn("_p", period_index(F.col("year"), F.col("month"))).withColumns({
        "_p1": F.lag("_p", 1).over(w), "_r1": F.lag("rate_of_return", 1).over(w),
        "_p2": F.lag("_p", 2).over(w), "_r2": F.lag("rate_of_return", 2).over(w)})
    contiguous = (F.col("_p1") == F.col("_p") - 1) & (F.col("_p2") == F.col("_p") - 2)
    value = ((F.lit(1.0) + F.col("rate_of_return")) * (F.lit(1.0) + F.col("_r1"))
             * (F.lit(1.0) + F.col("_r2")) - F.lit(1.0))
    return df.select("fund", "year", "month", F.when(contiguous, value).alias("three_month_return"))


def fund_return_volatility(returns: DataFrame) -> DataFrame:
    agg = returns.groupBy("fund").agg(
        F.count("rate_of_return").alias("n_months"), F.avg("rate_of_return").alias("mean_return"),
        F.stddev_samp("rate_of_return").alias("_sd"), F.min("rate_of_return").alias("min_return"),
        F.max("rate_of_return").alias("max_return"))
    return agg.select("fund", "n_months", "mean_return",
                      F.when(F.col("n_months") >= 2, F.col("_sd")).alias("stddev_return"),
                      "min_return", "max_return")


def fund_returns_reported_value(positions: DataFrame) -> DataFrame:
    """Returns from the funds' own market values; the start value is last month's end."""
    monthly = positions.groupBy("fund", "year", "month").agg(
        F.sum("market_value").alias("mv_end"), F.sum("realised_pl").alias("realised_pl"))
    w = _by_fund_period()
    df = monthly.withColumn("_p", period_index(F.col("year"), F.col("month"))).withColumns({
        "_prev_p": F.lag("_p").over(w), "_prev_mv": F.lag("mv_end").over(w)})
    mv_start = F.when(F.col("_prev_p") == F.col("_p") - 1, F.col("_prev_mv"))
    df = df.withColumn("mv_start", mv_start)
    return df.select("fund", "year", "month", "mv_start", "mv_end", "realised_pl",
                     rate_of_return(F.col("mv_start"), F.col("mv_end"), F.col("realised_pl"))
                     .alias("rate_of_return"))


def position_contribution(priced: DataFrame, valuation: DataFrame) -> DataFrame:
    """Each priced position's share of its fund's monthly rate of return.

    An index fund holds a large share of all positions, so each fund-month is joined in
    ``SHARES`` parts, told apart by instrument.
    """
    starts = valuation.select("fund", "year", "month", "mv_start",
                              F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))
    shared = priced.withColumn("_share", F.pmod(F.hash("instrument_id"), F.lit(SHARES)))
    joined = shared.join(starts, ["fund", "year", "month", "_share"])
    gain = (F.col("eom_price") - F.col("bom_price")) * F.col("quantity") + F.col("realised_pl")
    return joined.select("fund", "year", "month", "instrument_id",
                         ratio(gain, F.col("mv_start")).alias("contribution"))


def asset_class_returns(priced: DataFrame) -> DataFrame:
    valuation = fund_valuation(priced, keys=("fund", "year", "month", "asset_class"))
    return valuation.select(
        "fund", "year", "month", "asset_class", "mv_start", "mv_end", "realised_pl",
        rate_of_return(F.col("mv_start"), F.col("mv_end"), F.col("realised_pl")).alias("rate_of_return"))
