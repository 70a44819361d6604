"""Reference price feeds: normalisation, union and monthly first and last prices.

Each feed is a (date text, identifier, price) table with its own date layout
and asset-class label.  Feeds are described as data (``PriceFeed``), so a
third feed is one more entry in the union.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fundrecon.functions.dates import epoch_seconds, read_date


@dataclass(frozen=True)
class PriceFeed:
    """How one reference feed writes its rows."""

    name: str
    date_column: str
    id_column: str
    date_layout: str
    asset_class: str
    price_column: str = "price"


# The two feeds: bonds keyed by ISIN with ISO dates, equities keyed by ticker
# with month/day/year dates of one or two digits.
BOND_FEED = PriceFeed("bond", "tick_date", "isin", "yyyy-MM-dd", "Government Bonds")
EQUITY_FEED = PriceFeed("equity", "tick_date", "symbol", "M/d/yyyy", "Equities")

# The calendar view labels bonds in the singular.
CALENDAR_BOND_LABEL = "Government Bond"

UNIFIED_COLUMNS = ("price_date", "instrument_id", "price", "asset_class")


def normalize_feed(ticks: DataFrame, feed: PriceFeed, strict: bool = False,
                   asset_class: str | None = None) -> DataFrame:
    """price_date, instrument_id, price, asset_class; one row per tick, repeats kept.

    Strict mode fails the job on the first date that does not read in the
    feed's layout; lenient mode keeps the row with a null price_date.
    """
    text = F.col(feed.date_column)
    parsed = read_date(text, feed.date_layout)
    if strict:
        ticks = ticks.filter(F.when(parsed.isNotNull(), F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit(f"unreadable {feed.name} tick date: '"), F.coalesce(text, F.lit("null")),
            F.lit(f"' is not {feed.date_layout}"))).cast("boolean")))
    return ticks.select(
        parsed.alias("price_date"),
        F.col(feed.id_column).alias("instrument_id"),
        F.col(feed.price_column).cast("double").alias("price"),
        F.lit(asset_class or feed.asset_class).alias("asset_class"))


def union_feeds(*normalized: DataFrame) -> DataFrame:
    """Bag union of any number of normalised feeds; nothing merged or dropped."""
    return reduce(lambda a, b: a.unionByName(b), normalized)


def unified_prices(bond_ticks: DataFrame, equity_ticks: DataFrame, strict: bool = False) -> DataFrame:
    return union_feeds(normalize_feed(bond_ticks, BOND_FEED, strict),
                       normalize_feed(equity_ticks, EQUITY_FEED, strict))


def price_calendar(bond_ticks: DataFrame, equity_ticks: DataFrame) -> DataFrame:
    """All ticks with epoch seconds and integer day, month and year of their date."""
    unified = union_feeds(normalize_feed(bond_ticks, BOND_FEED, asset_class=CALENDAR_BOND_LABEL),
                          normalize_feed(equity_ticks, EQUITY_FEED))
    d = F.col("price_date")
    return unified.select("asset_class", "instrument_id", "price",
                          epoch_seconds(d).alias("price_epoch"), F.dayofmonth(d).alias("day"),
                          F.month(d).alias("month"), F.year(d).alias("year"))


def _with_period(unified: DataFrame) -> DataFrame:
    return unified.withColumns({"year": F.year("price_date"), "month": F.month("price_date")})


def valid_ticks(unified: DataFrame) -> DataFrame:
    """Ticks whose date read, with their calendar period."""
    return _with_period(unified.filter(F.col("price_date").isNotNull()))


def monthly_prices(unified: DataFrame, with_dates: bool = False) -> DataFrame:
    """instrument_id, year, month, bom_price, eom_price (and eom_date on request).

    BOM is the kept price of the month's first tick day, EOM that of its last;
    a null price stays null.  Ticks are shuffled as they are and summed up
    after it, where each day of the month has a column for its highest price:
    in a part of a feed that isn't sorted nearly every tick would open a month
    of its own, which takes many times the memory of the tick.  The result is
    laid out for the join to positions.  Ticks whose date did not read are
    dropped as months without a day: a filter before the aggregation would read
    every date twice.
    """
    key, days = ["instrument_id", "year", "month"], range(1, 32)
    ticks = _with_period(unified).select(*key, F.dayofmonth("price_date").alias("_day"), "price")
    months = (ticks.repartition(*key).groupBy(*key).agg(
                  F.min("_day").alias("_bom"), F.max("_day").alias("_eom"),
                  *[F.max(F.when(F.col("_day") == day, F.col("price"))).alias(f"_{day}") for day in days])
              .where(F.col("_eom").isNotNull()))
    highest = F.array(*[f"_{day}" for day in days])
    eom_date = F.make_date("year", "month", "_eom").alias("eom_date")
    return months.select(*key, F.element_at(highest, F.col("_bom")).alias("bom_price"),
                         F.element_at(highest, F.col("_eom")).alias("eom_price"), *([eom_date] if with_dates else []))


def latest_price_in_month(unified: DataFrame) -> DataFrame:
    """Every tick on an instrument's last tick day of each month, ties kept.

    The window's groups are one instrument-month of ticks (about a month of
    days), and the rank filter becomes a group limit before the shuffle.
    """
    w = Window.partitionBy("instrument_id", "year", "month").orderBy(F.col("price_date").desc())
    return (valid_ticks(unified).withColumn("_rank", F.rank().over(w))
            .filter(F.col("_rank") == 1)
            .select("instrument_id", "asset_class", "price_date", "price"))


def feed_date_errors(ticks: DataFrame, feed: PriceFeed) -> DataFrame:
    """Distinct rows whose date does not read in the feed's layout, with their count."""
    bad = ticks.filter(read_date(F.col(feed.date_column), feed.date_layout).isNull())
    return (bad.groupBy(F.col(feed.date_column).alias("tick_date"),
                        F.col(feed.id_column).alias("instrument_id"),
                        F.col(feed.price_column).cast("double").alias("price"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(feed.name).alias("feed"), "tick_date", "instrument_id", "price", "n_rows"))


def duplicate_ticks(unified: DataFrame) -> DataFrame:
    """Instrument-days with two or more valid ticks, and whether their prices differ."""
    grouped = (valid_ticks(unified).groupBy("instrument_id", "price_date")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("price").alias("n_prices"),
                    F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    return (grouped.filter(F.col("n_rows") >= 2)
            .withColumn("conflicting", F.col("n_prices") > 1))


def last_weekday_of_month(day):
    end = F.last_day(day)
    dow = F.dayofweek(end)
    return F.date_sub(end, F.when(dow == 7, 1).when(dow == 1, 2).otherwise(0))


def eom_price_staleness(monthly_with_dates: DataFrame) -> DataFrame:
    """Monthly prices whose last tick day falls before the month's last weekday."""
    from fundrecon.functions.dates import weekdays_after
    eom = F.col("eom_date")
    stale = monthly_with_dates.filter(eom < last_weekday_of_month(eom))
    return stale.select("instrument_id", "year", "month", "eom_date",
                        weekdays_after(eom, F.last_day(eom)).cast("int").alias("weekdays_short"))


def instrument_monthly_returns(monthly: DataFrame) -> DataFrame:
    """Price change within each month and against the previous calendar month's close."""
    from fundrecon.functions.dates import period_index
    from fundrecon.functions.numbers import ratio
    p = period_index(F.col("year"), F.col("month"))
    w = Window.partitionBy("instrument_id").orderBy("_p")
    with_prev = monthly.withColumn("_p", p).withColumns({
        "_prev_p": F.lag("_p").over(w), "_prev_eom": F.lag("eom_price").over(w)})
    prev_eom = F.when(F.col("_prev_p") == F.col("_p") - 1, F.col("_prev_eom"))
    return with_prev.select(
        "instrument_id", "year", "month",
        (ratio(F.col("eom_price"), F.col("bom_price")) - 1).alias("within_month"),
        (ratio(F.col("eom_price"), prev_eom) - 1).alias("month_over_month"))
