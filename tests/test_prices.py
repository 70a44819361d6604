from datetime import date

import pytest

from fundrecon.operators import prices


def bonds(spark, rows):
    return spark.createDataFrame(rows, "tick_date string, isin string, price double")


def equities(spark, rows):
    return spark.createDataFrame(rows, "tick_date string, symbol string, price double")


def test_feeds_normalise_and_unite(spark):
    u = prices.unified_prices(bonds(spark, [("2018-10-31", "ABCDEF", 98.12)]),
                              equities(spark, [("10/1/2018", "AAA", 100.0)]))
    got = sorted(tuple(r) for r in u.collect())
    assert got == [(date(2018, 10, 1), "AAA", 100.0, "Equities"),
                   (date(2018, 10, 31), "ABCDEF", 98.12, "Government Bonds")]


def test_strict_mode_fails_on_a_bad_date(spark):
    df = prices.normalize_feed(equities(spark, [("2018-10-01", "AAA", 1.0)]), prices.EQUITY_FEED, strict=True)
    with pytest.raises(Exception, match="unreadable equity tick date"):
        df.collect()
    lenient = prices.normalize_feed(equities(spark, [("2018-10-01", "AAA", 1.0)]), prices.EQUITY_FEED)
    assert lenient.first().price_date is None


@pytest.mark.parametrize("text,ok", [("02/29/2024", True), ("2/29/2023", False), ("13/1/2023", False),
                                      ("1/1/23", False), ("01/5/2022", True), ("", False)])
def test_equity_layout(spark, text, ok):
    df = prices.normalize_feed(equities(spark, [(text, "A", 1.0)]), prices.EQUITY_FEED)
    assert (df.first().price_date is not None) == ok


def test_calendar_view_labels_and_epoch(spark):
    cal = prices.price_calendar(bonds(spark, [("2023-02-28", "B1", 1.0), ("2023/02/28", "B1", 2.0)]),
                                equities(spark, []))
    rows = {r.price: r for r in cal.collect()}
    assert rows[1.0].asset_class == "Government Bond" and rows[1.0].price_epoch == 1677542400
    assert (rows[1.0].day, rows[1.0].month, rows[1.0].year) == (28, 2, 2023)
    assert rows[2.0].price_epoch is None


def test_monthly_first_and_last(spark):
    ticks = equities(spark, [("9/1/2018", "AAA", 60.0), ("9/30/2018", "AAA", 80.0),
                             ("10/1/2018", "AAA", 80.0), ("10/31/2018", "AAA", 100.0),
                             ("10/1/2018", "BBB", 70.0), ("10/31/2018", "BBB", 90.0)])
    m = prices.monthly_prices(prices.unified_prices(bonds(spark, []), ticks))
    got = sorted(tuple(r) for r in m.collect())
    assert got == [("AAA", 2018, 9, 60.0, 80.0), ("AAA", 2018, 10, 80.0, 100.0), ("BBB", 2018, 10, 70.0, 90.0)]


def test_monthly_edge_cases(spark):
    ticks = equities(spark, [("3/1/2023", "ONE", 5.0),
                             ("3/1/2023", "NUL", 1.0), ("3/31/2023", "NUL", None),
                             ("3/1/2023", "TWO", 1.0), ("3/31/2023", "TWO", 7.0), ("3/31/2023", "TWO", 9.0),
                             ("3/31/2023", "TWO", None)])
    m = {r.instrument_id: r for r in prices.monthly_prices(prices.unified_prices(bonds(spark, []), ticks)).collect()}
    assert m["ONE"].bom_price == m["ONE"].eom_price == 5.0
    assert m["NUL"].eom_price is None and m["NUL"].bom_price == 1.0
    assert m["TWO"].eom_price == 9.0


def test_latest_price_keeps_ties(spark):
    ticks = equities(spark, [("3/30/2023", "A", 1.0), ("3/31/2023", "A", 2.0), ("3/31/2023", "A", 2.0),
                             ("3/31/2023", "A", None)])
    got = prices.latest_price_in_month(prices.unified_prices(bonds(spark, []), ticks)).collect()
    assert len(got) == 3 and all(r.price_date == date(2023, 3, 31) for r in got)


def test_duplicate_ticks_and_staleness(spark):
    ticks = equities(spark, [("3/30/2023", "A", 1.0), ("3/30/2023", "A", 1.5), ("3/29/2023", "B", 1.0),
                             ("3/29/2023", "B", 1.0)])
    u = prices.unified_prices(bonds(spark, []), ticks)
    dup = {r.instrument_id: r for r in prices.duplicate_ticks(u).collect()}
    assert dup["A"].conflicting and not dup["B"].conflicting and dup["B"].n_prices == 1
    stale = {r.instrument_id: r for r in prices.eom_price_staleness(prices.monthly_prices(u, with_dates=True)).collect()}
    assert stale["A"].weekdays_short == 1 and stale["B"].weekdays_short == 2


def test_monthly_prices_shuffle_once_and_no_window(spark):
    ticks = equities(spark, [("3/30/2023", "A", 1.0)])
    plan = prices.monthly_prices(prices.unified_prices(bonds(spark, []), ticks))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in text
    assert text.count("Exchange") == 1


def test_instrument_returns_need_adjacent_months(spark):
    monthly = spark.createDataFrame([("A", 2023, 1, 10.0, 11.0), ("A", 2023, 2, 11.0, 12.1), ("A", 2023, 4, 0.0, 5.0)],
                                    "instrument_id string, year int, month int, bom_price double, eom_price double")
    r = {r.month: r for r in prices.instrument_monthly_returns(monthly).collect()}
    assert r[1].month_over_month is None and abs(r[2].month_over_month - 0.1) < 1e-12
    assert r[4].month_over_month is None and r[4].within_month is None


def test_strict_feeds_fail_whatever_is_read(spark):
    ticks = bonds(spark, [("2023-01-02", "X", 1.0), ("2023-13-02", "X", 1.0)])
    strict = prices.normalize_feed(ticks, prices.BOND_FEED, strict=True)
    assert prices.normalize_feed(ticks, prices.BOND_FEED).count() == 2
    for job in (strict.count, strict.select("price").collect):
        with pytest.raises(Exception, match="unreadable"):
            job()
