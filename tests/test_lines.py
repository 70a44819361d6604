import pytest

from fundrecon.operators.lines import (invalid_position_lines, scan_position_lines, scan_with_target_schema,
                                       target_read_schema)
from fundrecon.schemas import RAW_LINE_FIELDS


def line(price="1.0", quantity="2", pl="0", mv="2", ftype="Equities", symbol="AAA", name="A Co", sid=""):
    return ("f1", 1, ftype, symbol, name, sid, price, quantity, pl, mv)


SCHEMA = "file_path string, line_no int, " + ", ".join(f"{c} string" for c in RAW_LINE_FIELDS)


@pytest.mark.parametrize("text,value", [
    ("75.98", 75.98), (" 75.98 ", 75.98), ("-3", -3.0), ("+1.5", 1.5), ("1.2E+03", 1200.0),
    ("5.930000E+00", 5.93), (".5", 0.5), ("N/A", None), ("oops", None), ("-", None),
    ("1,234.56", None), ("(12.50)", None), ("", None), ("inf", None), ("1.5d", None), (None, None),
])
def test_number_rule(spark, text, value):
    df = spark.createDataFrame([line(price=text)], SCHEMA)
    assert scan_position_lines(df).first().price == value


def test_text_is_kept_and_empty_is_null(spark):
    df = spark.createDataFrame([line(symbol=" aaa ", sid="", name="Østervik Verfinity SA")], SCHEMA)
    row = scan_position_lines(df).first()
    assert row.symbol == " aaa " and row.security_id is None and row.security_name == "Østervik Verfinity SA"


def test_bad_fields_listed_in_order(spark):
    df = spark.createDataFrame([line(ftype="", price="N/A", mv="(1)"), line()], SCHEMA)
    rows = invalid_position_lines(df).collect()
    assert len(rows) == 1 and rows[0].bad_fields == ["financial_type", "price", "market_value"]


def test_target_schema_follows_the_store(spark):
    store = spark.createDataFrame([], "row_id bigint, asset_class string, symbol string, security_name string, "
                                      "security_id string, price double, quantity double, realised_pl double, "
                                      "market_value double, fund string, report_epoch bigint, year int, month int")
    names = [f.name for f in target_read_schema(store.schema).fields]
    assert names == ["asset_class", "symbol", "security_name", "security_id", "price", "quantity",
                     "realised_pl", "market_value"]


def test_a_column_added_to_the_store_reads_as_null(spark):
    store = spark.createDataFrame([], "asset_class string, symbol string, security_name string, security_id string, "
                                      "price double, quantity double, realised_pl double, market_value double, "
                                      "fund string, currency_rate double")
    row = scan_with_target_schema(spark.createDataFrame([line()], SCHEMA), store).first()
    assert row.market_value == 2.0 and row.currency_rate is None
