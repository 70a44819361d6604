"""Price breaks: each fund's reported price against the reference price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fundrecon.operators.positions import join_prices, with_instrument_key
from fundrecon.operators.prices import monthly_prices

BREAK_COLUMNS = ("fund", "asset_class", "instrument_id", "year", "month", "price_break")


def price_breaks(positions: DataFrame, monthly: DataFrame, extra=()) -> DataFrame:
    """Reported price minus the month's last reference price, for every priced position.

    Signed, no tolerance, zero breaks kept; null when either price is null.
    """
    joined = join_prices(positions, monthly)
    return joined.select(*BREAK_COLUMNS[:-1], (F.col("price") - F.col("eom_price")).alias("price_break"),
                         *extra)


def break_details(positions: DataFrame, monthly_with_dates: DataFrame) -> DataFrame:
    joined = join_prices(positions, monthly_with_dates)
    return joined.select("fund", "asset_class", "instrument_id", "year", "month", "eom_date",
                         F.col("price").alias("fund_price"), "eom_price",
                         (F.col("price") - F.col("eom_price")).alias("price_break"))


def asof_price_breaks(positions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Breaks against the last reference price on or before each position's month end.

    ticks: instrument_id, price_date, price; the highest price of a day counts.
    The as-of step runs on distinct instrument-periods, never on positions:
    the month's last priced day is found per instrument-month, and a window
    per instrument over its months (bounded by the span of history) carries
    the latest one forward.  Positions then take it through an equi-join that
    keeps the prices, not the positions, in memory.
    """
    from fundrecon.functions.dates import period_index
    last_in_month = monthly_prices(ticks.filter(F.col("price").isNotNull()), with_dates=True).select(
        "instrument_id", "year", "month", F.struct(F.col("eom_date").alias("price_date"), F.col("eom_price").alias("price")).alias("ref"))
    keyed = with_instrument_key(positions).filter(F.col("instrument_id").isNotNull())
    wanted = keyed.select("instrument_id", "year", "month").distinct()
    grid = (wanted.join(last_in_month, ["instrument_id", "year", "month"], "full")
            .withColumn("_p", period_index(F.col("year"), F.col("month"))))
    w = (Window.partitionBy("instrument_id").orderBy("_p")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = grid.select("instrument_id", "year", "month",
                          F.last("ref", ignorenulls=True).over(w).alias("ref"))
    joined = keyed.join(carried.filter(F.col("ref").isNotNull()).hint("shuffle_hash"), ["instrument_id", "year", "month"])
    return joined.select("fund", "asset_class", "instrument_id", "year", "month",
                         F.col("ref.price_date").alias("ref_date"), F.col("ref.price").alias("ref_price"),
                         (F.col("price") - F.col("ref.price")).alias("price_break"))


def break_summary_by_fund_month(breaks: DataFrame) -> DataFrame:
    b = F.col("price_break")
    agg = breaks.groupBy("fund", "year", "month").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count(F.when(b.isNull(), 1)).alias("n_null"),
        F.count(F.when(b == 0, 1)).alias("n_zero"),
        F.count(F.when(b != 0, 1)).alias("n_breaks"),
        F.sum(F.abs(b)).alias("sum_abs_break"),
        F.max(F.abs(b)).alias("max_abs_break"))
    return agg


def largest_breaks_per_month(breaks: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest absolute breaks per month, ties at the cut kept.

    rank() filtered by a constant is planned as a per-partition group limit
    before the shuffle, so each month's candidates stay small.
    """
    w = Window.partitionBy("year", "month").orderBy(F.abs("price_break").desc())
    ranked = breaks.filter(F.col("price_break").isNotNull()).withColumn("rank", F.rank().over(w))
    return (ranked.filter(F.col("rank") <= top)
            .select("year", "month", F.col("rank").cast("int").alias("rank"), "fund", "asset_class",
                    "instrument_id", "price_break"))


def cross_fund_price_dispersion(priced: DataFrame) -> DataFrame:
    agg = (priced.filter(F.col("price").isNotNull())
           .groupBy("instrument_id", "year", "month")
           .agg(F.count_distinct("fund").alias("n_funds"), F.min("price").alias("min_price"),
                F.max("price").alias("max_price"), F.max("eom_price").alias("eom_price")))
    return (agg.filter(F.col("n_funds") >= 2)
            .select("instrument_id", "year", "month", "n_funds", "min_price", "max_price",
                    (F.col("max_price") - F.col("min_price")).alias("spread"), "eom_price"))


def approx_break_quantiles(breaks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of |break| per month (rank error 1/accuracy)."""
    a = F.abs(F.col("price_break"))
    agg = (breaks.filter(F.col("price_break").isNotNull()).groupBy("year", "month")
           .agg(F.count(F.lit(1)).alias("n_breaks"),
                F.percentile_approx(a, [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return agg.select("year", "month", "n_breaks", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def sampled_break_audit(breaks: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of breaks, at least one per fund-month.

    breaks must carry ``position_uid``.  Each row is kept when a seeded hash
    of its identity falls under ``fraction``, so the sample does not depend
    on partitioning.  A fund-month whose smallest hash is above that gets the
    row that has it; the pick is a group limit, so no group is gathered whole.
    """
    scale = 1 << 40
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("position_uid")), F.lit(scale))
    hashed, limit = breaks.withColumn("_h", h), F.lit(int(fraction * scale))
    kept = hashed.filter(F.col("_h") < limit)
    w = Window.partitionBy("fund", "year", "month").orderBy("_h", "position_uid")
    fallback = (hashed.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
                .filter(F.col("_h") >= limit).drop("_n"))
    return kept.unionByName(fallback).select(*BREAK_COLUMNS)


def stale_fund_prices(details: DataFrame, ticks: DataFrame) -> DataFrame:
    """Breaks whose reported price is a reference price of an earlier day, with the latest such day.

    details: rows of ``break_details``; ticks: valid ticks, every price of a day.  The days of one
    instrument and price come as one array (at most one entry a day), so breaks are not multiplied.
    """
    days = (ticks.where(F.col("price").isNotNull()).groupBy("instrument_id", F.col("price").alias("fund_price"))
            .agg(F.collect_set("price_date").alias("days")))
    found = (details.where(F.col("price_break") != 0).join(days, ["instrument_id", "fund_price"])
             .withColumn("price_date", F.array_max(F.filter("days", lambda day: day <= F.col("eom_date")))))
    return (found.where(F.col("price_date").isNotNull())
            .select("fund", "asset_class", "instrument_id", "year", "month", "fund_price", "eom_price", "eom_date",
                    "price_date", F.date_diff("eom_date", "price_date").alias("days_old")))
