"""How much the jobs shuffle and keep, told by their physical plans."""

from pyspark.sql import functions as F

from fundrecon.operators import breaks, prices
from fundrecon.sources.position_files import number_lines, read_landing_folder

UNIFIED = "price_date date, instrument_id string, price double, asset_class string"
STORE = "fund string, year int, month int, symbol string, source_file string, arrival timestamp"
HELD = "fund string, year int, month int, asset_class string, symbol string, security_id string, price double, quantity double"


def plan_of(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_a_month_of_ticks_is_one_row_before_the_shuffle(spark):
    plan = prices.monthly_prices(spark.createDataFrame([], UNIFIED))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    # The row is made right after the shuffle: before it, unsorted ticks would take a row each.
    assert plan.index("partial_max") < plan.index("Exchange ")


def test_the_date_of_a_tick_is_read_once(spark):
    bonds = spark.createDataFrame([("2023-03-01", "B", 1.0), ("2023-03-32", "B", 9.0), ("", "C", 2.0)], "tick_date string, isin string, price double")
    equities = spark.createDataFrame([("3/1/2023", "A", 1.0), ("13/1/2023", "A", 9.0)], "tick_date string, symbol string, price double")
    months = prices.monthly_prices(prices.unified_prices(bonds, equities))
    assert plan_of(months).count("RLIKE") == 2
    assert sorted(map(tuple, months.collect())) == [("A", 2023, 3, 1.0, 1.0), ("B", 2023, 3, 1.0, 1.0)]


def test_days_without_a_price_and_repeated_days(spark):
    rows = [("2023-01-02", "A", None), ("2023-01-02", "A", 3.0), ("2023-01-02", "A", 5.0), ("2023-01-31", "A", None),
            ("2023-02-28", "A", 7.0)]
    ticks = spark.createDataFrame(rows, "day string, instrument_id string, price double").withColumn("price_date", F.to_date("day"))
    found = prices.monthly_prices(ticks, with_dates=True).orderBy("month").collect()
    assert [(r.month, r.bom_price, r.eom_price, str(r.eom_date)) for r in found] == [
        (1, 5.0, None, "2023-01-31"), (2, 7.0, 7.0, "2023-02-28")]


def test_as_of_prices_sort_no_days(spark):
    plan = plan_of(breaks.asof_price_breaks(spark.createDataFrame([], HELD), spark.createDataFrame([], UNIFIED)))
    assert "SortAggregate" not in plan


def test_positions_meet_their_prices_unsorted(spark):
    monthly = spark.createDataFrame([("B", 2023, 3, 1.0, 2.0)], "instrument_id string, year int, month int, bom_price double, eom_price double")
    held = spark.createDataFrame([("F", 2023, 3, "Bonds", None, "B", 5.0), ("F", 2023, 3, "Bonds", None, None, 5.0)],
                                 "fund string, year int, month int, asset_class string, symbol string, security_id string, price double")
    found = breaks.price_breaks(held, monthly)
    assert "ShuffledHashJoin" in plan_of(found) and "Sort" not in plan_of(found)
    assert [row.price_break for row in found.collect()] == [3.0]


def test_positions_meet_as_of_prices_unsorted(spark):
    ticks = spark.createDataFrame([("B", "2023-02-27", 2.0)], "instrument_id string, day string, price double").selectExpr(
        "instrument_id", "date(day) price_date", "price")
    held = spark.createDataFrame([("F", 2023, 3, "Bonds", None, "B", 5.0), ("F", 2023, 1, "Bonds", None, "B", 5.0)],
                                 "fund string, year int, month int, asset_class string, symbol string, security_id string, price double")
    found = breaks.asof_price_breaks(held, ticks)
    assert "ShuffledHashJoin" in plan_of(found)
    assert [(row.month, row.price_break) for row in found.collect()] == [(3, 3.0)]


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("head\none\ntwo\n")
    numbered = number_lines(read_landing_folder(spark, str(tmp_path)))
    assert "SortMergeJoin" not in plan_of(numbered) and "BroadcastHashJoin" in plan_of(numbered)
    assert sorted((r.line_index, r.value) for r in numbered.collect()) == [(0, "head"), (1, "one"), (2, "two")]
