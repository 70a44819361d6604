import random
from datetime import date, timedelta

from fundrecon.operators.daily_value import daily_fund_value

POSITIONS = "fund string, asset_class string, symbol string, security_id string, quantity double, year int, month int"
TICKS = "price_date date, instrument_id string, price double, asset_class string"


def brute_force(positions, ticks):
    """Every fund, price day and position of the month before, one by one."""
    ticks = [t for t in ticks if t[0] and t[2] is not None]
    days = sorted({t[0] for t in ticks})
    result = {}
    for day in days:
        before = (day.replace(day=1) - timedelta(days=1))
        latest = {}
        for when, instrument, price, _ in sorted(ticks, key=lambda t: (t[0], t[2])):
            if when <= day and instrument is not None:
                latest[instrument] = price
        for fund, kind, symbol, security, quantity, year, month in positions:
            if (year, month) == (before.year, before.month):
                price = latest.get(symbol if kind == "Equities" else security)
                value, priced, unpriced = result.get((fund, day), (None, 0, 0))
                if price is not None and quantity is not None:
                    value = (value or 0.0) + price * quantity
                result[fund, day] = value, priced + (price is not None), unpriced + (price is None)
    return result


def test_values_are_those_of_brute_force(spark):
    rng = random.Random(2)
    names = ["AAA", "BBB", "CCC", "DDD", None]
    ticks = [(date(2022, 11, 3) + timedelta(days=rng.randint(0, 120)), rng.choice(names),
              rng.choice([None, float(rng.randint(1, 9))]), "x") for _ in range(90)]
    ticks += [(None, "AAA", 1.0, "x"), (date(2023, 1, 31), "BBB", 4.0, "x"), (date(2023, 1, 31), "BBB", 7.0, "x")]
    positions = [(rng.choice(["F", "G", "H"]), rng.choice(["Equities", "Cash", None]), rng.choice(names), rng.choice(names),
                  rng.choice([None, 2.0, -3.0]), year, month)
                 for year, month in [(2022, 10), (2022, 12), (2023, 1), (2023, 2), (2024, 5)] for _ in range(12)]
    positions += [("only cash", "Cash", None, None, 5.0, 2022, 12)] + positions[:2]
    found = daily_fund_value(spark.createDataFrame(positions, POSITIONS), spark.createDataFrame(ticks, TICKS))
    assert {(r.fund, r.price_date): (r.value, r.n_priced, r.n_unpriced) for r in found.collect()} == brute_force(positions, ticks)


def test_holdings_are_not_multiplied_by_days(spark):
    found = daily_fund_value(spark.createDataFrame([], POSITIONS), spark.createDataFrame([], TICKS))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan
    assert found.collect() == []
