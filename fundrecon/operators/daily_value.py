"""Each fund's value on every price day between its month-end reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrecon.functions.dates import period_index
from fundrecon.operators.positions import with_instrument_key

DAYS = range(1, 32)


def _prices_by_day(ticks: DataFrame, held: DataFrame) -> DataFrame:
    """instrument_id, period and the latest price on each day of the month, ``day_1`` to ``day_31``.

    One row per instrument and month with a tick or a holding; months without ticks carry the
    last earlier price.
    """
    rows = ticks.where("instrument_id is not null").unionByName(
        held.where("instrument_id is not null").select("instrument_id", "period"), allowMissingColumns=True)
    day = F.dayofmonth("price_date")
    months = rows.groupBy("instrument_id", "period").agg(
        F.max(F.struct("price_date", "price")).alias("last"), *(F.max(F.when(day == k, F.col("price"))).alias(f"tick_{k}") for k in DAYS))
    earlier = Window.partitionBy("instrument_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("carried", F.last("last.price", ignorenulls=True).over(earlier))
    return months.select("instrument_id", "period", *(
        F.coalesce(*(F.col(f"tick_{j}") for j in range(k, 0, -1)), "carried").alias(f"day_{k}") for k in DAYS))


def daily_fund_value(positions: DataFrame, unified: DataFrame) -> DataFrame:
    """The value of each fund's last reported holdings on every price day of the following month.

    A price day is one on which any instrument has a price; each holding counts at its
    instrument's latest price on or before that day, however old. ``value`` leaves out positions
    without a price or quantity and is null if none is left; ``n_priced`` and ``n_unpriced`` count
    the positions with and without a price.

    A month's daily prices of an instrument stand side by side in one row, and the days are summed
    as columns, so holdings meet one row each and are never multiplied by days.
    """
    ticks = unified.where("price_date is not null and price is not null").select(
        "instrument_id", period_index(F.year("price_date"), F.month("price_date")).alias("period"), "price_date", "price")
    held = (with_instrument_key(positions)
            .groupBy("fund", "instrument_id", (period_index(F.col("year"), F.col("month")) + 1).alias("period"))
            .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("n")))
    valued = held.join(_prices_by_day(ticks, held), ["instrument_id", "period"], "left").groupBy("fund", "period").agg(
        F.sum("n").alias("n"),
        F.array(*(F.sum(F.col("quantity") * F.col(f"day_{k}")) for k in DAYS)).alias("values"),
        F.array(*(F.sum(F.when(F.col(f"day_{k}").isNotNull(), F.col("n")).otherwise(0)) for k in DAYS)).alias("priced"))
    place = F.dayofmonth("price_date") - 1
    n_priced = F.get("priced", place)
    return valued.join(ticks.select("period", "price_date").distinct(), "period").select(
        "fund", "price_date", F.get("values", place).alias("value"), n_priced.alias("n_priced"), (F.col("n") - n_priced).alias("n_unpriced"))
