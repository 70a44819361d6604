"""Late files, corrected registries and misspelt identifiers, on small rows made up for the tests."""

from datetime import date, datetime

from fundrecon.operators.attribution import redated_files
from fundrecon.operators.breaks import sampled_break_audit, stale_fund_prices
from fundrecon.operators.late_files import late_file_impact
from fundrecon.operators.positions import recoverable_positions, unpriced_positions

LAYOUT = "date_token string, date_layout string"
TOKEN = r"\d{2}-\d{2}-\d{4}"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_files_are_dated_anew_after_a_layout_correction(spark):
    landed = datetime(2023, 3, 1)
    files = spark.createDataFrame([("Ann.01-02-2023.csv", landed), ("Bob.01-02-2023.csv", landed),
                                   ("Cyd.01-02-2023.csv", landed), ("Dan.01-02-2023.csv", landed)],
                                  "file_path string, landed_at timestamp")
    registry = spark.createDataFrame([("Ann", TOKEN, "dd-MM-yyyy"), ("Bob", TOKEN, "dd-MM-yyyy"), ("Cyd", None, None),
                                      ("Dan", TOKEN, "dd-MM-yyyy")], f"fund string, {LAYOUT}")
    changes = spark.createDataFrame([
        (1, "Ann", datetime(2023, 1, 1), None, None), (2, "Ann", datetime(2023, 1, 1), TOKEN, "MM-dd-yyyy"),
        (3, "Ann", datetime(2023, 4, 1), TOKEN, "dd-MM-yyyy"), (4, "Bob", datetime(2023, 4, 1), TOKEN, "dd-MM-yyyy"),
        (5, "Cyd", datetime(2023, 1, 1), TOKEN, "dd-MM-yyyy"), (6, "Cyd", datetime(2023, 4, 1), None, None),
        (7, "Dan", datetime(2023, 1, 1), TOKEN, "dd-MM-yyyy")],
        f"change_id long, fund string, changed_at timestamp, {LAYOUT}")
    got = redated_files(files, registry, changes).drop("file_path", "landed_at")
    assert rows(got) == [
        ("Ann", "MM-dd-yyyy", "dd-MM-yyyy", date(2023, 1, 2), date(2023, 2, 1), "move"),
        ("Bob", None, "dd-MM-yyyy", None, date(2023, 2, 1), "add"),
        ("Cyd", "dd-MM-yyyy", None, date(2023, 2, 1), None, "remove")]


def test_stale_prices_name_their_latest_day(spark):
    end = date(2023, 1, 31)
    details = spark.createDataFrame(
        [("F", "Equities", "A", 2023, 1, end, price, 12.0, price and price - 12.0) for price in (10.0, 11.0, 12.0, 13.0, None)],
        "fund string, asset_class string, instrument_id string, year int, month int, eom_date date, fund_price double, "
        "eom_price double, price_break double")
    ticks = spark.createDataFrame([("A", date(2022, 12, 1), 10.0), ("A", date(2023, 1, 30), 10.0), ("A", date(2023, 2, 1), 10.0),
                                   ("A", end, 11.0), ("A", end, 12.0), ("A", date(2023, 2, 1), 13.0), ("A", end, None)],
                                  "instrument_id string, price_date date, price double")
    got = stale_fund_prices(details, ticks).select("fund_price", "price_date", "days_old")
    assert rows(got) == [(10.0, date(2023, 1, 30), 1), (11.0, end, 0)]


def test_misspelt_identifiers_find_their_price(spark):
    positions = spark.createDataFrame([
        ("F", "Equities", "aa ", None), ("F", "Equity", "AA", "XS1"), ("F", "Cash", None, None), ("F", "Equities", "AA", None),
        ("F", "Corporate Bonds", None, " xs1"), ("F", "Equities", " ", "none")],
        "fund string, asset_class string, symbol string, security_id string").selectExpr(
        "*", "2023 year", "1 month", "1.5D realised_pl", "2D market_value")
    monthly = spark.createDataFrame([("AA", 5.0), ("XS1 ", 7.0), ("xs1", 8.0)], "instrument_id string, eom_price double").selectExpr(
        "*", "2023 year", "1 month")
    got = recoverable_positions(positions, monthly).select("asset_class", "symbol", "matched_id", "eom_price")
    assert rows(got) == [("Corporate Bonds", None, "XS1 ", 7.0), ("Equities", "aa ", "AA", 5.0), ("Equity", "AA", "AA", 5.0)]
    reasons = unpriced_positions(positions, monthly).groupBy("reason").count()
    assert rows(reasons) == [("no_identifier", 1), ("no_price", 4)]


def test_a_late_file_changes_the_next_report(spark):
    values = spark.createDataFrame([
        (2023, 1, "Ann", None, 100.0, 110.0, 0.0), (2023, 1, "Bob", "late", 100.0, 120.0, 0.0),
        (2023, 1, "Cyd", "never", 1.0, 9.0, 0.0), (2023, 2, "Ann", "new", 100.0, 110.0, 0.0)],
        "year int, month int, fund string, source_file string, mv_start double, mv_end double, realised_pl double")
    files = spark.createDataFrame([("late", datetime(2023, 3, 1)), ("new", datetime(2023, 3, 1)), ("never", datetime(2024, 1, 1))],
                                  "file_path string, landed_at timestamp")
    runs = spark.createDataFrame([(9, datetime(2023, 2, 15)), (4, datetime(2023, 3, 15)), (5, None), (6, datetime(2023, 4, 15))],
                                 "run_id long, written_at timestamp")
    assert rows(late_file_impact(values, files, runs)) == [(4, 2023, 1, 1, 110.0, 230.0, ["Ann"], ["Bob"])]


def test_a_sample_covers_every_fund_month(spark):
    breaks = spark.range(3000).selectExpr(
        "concat('F', id % 30) fund", "'Equities' asset_class", "'A' instrument_id", "2023 year", "1 month",
        "cast(id as double) price_break", "cast(id as string) position_uid")
    none = sampled_break_audit(breaks, fraction=0.0).groupBy("fund").count().collect()
    assert len(none) == 30 and {r["count"] for r in none} == {1}
    some = sampled_break_audit(breaks, fraction=0.1)
    assert 200 < some.count() < 400 and some.distinct().count() == some.count()
    assert sampled_break_audit(breaks, fraction=1.0).count() == 3000
