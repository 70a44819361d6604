"""Schemas, column orders and report headings."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a position file line, in file order.  Files bind by
# position: the fourth heading says ISIN or SEDOL but fills one column.
RAW_LINE_FIELDS = ("financial_type", "symbol", "security_name", "security_id",
                   "price", "quantity", "realised_pl", "market_value")

RAW_LINE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RAW_LINE_FIELDS])

POSITION_TEXT_FIELDS = ("asset_class", "symbol", "security_name", "security_id")
POSITION_NUMBER_FIELDS = ("price", "quantity", "realised_pl", "market_value")
POSITION_FIELDS = POSITION_TEXT_FIELDS + POSITION_NUMBER_FIELDS

POSITION_LINE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in POSITION_TEXT_FIELDS]
    + [T.StructField(n, T.DoubleType()) for n in POSITION_NUMBER_FIELDS])

# Columns of the position store, in order; the last four come from the file name.
STORE_COLUMNS = POSITION_FIELDS + ("fund", "report_epoch", "year", "month")
STORE_DERIVED_COLUMNS = ("row_id", "fund", "report_epoch", "year", "month")

STORE_SCHEMA = T.StructType(
    list(POSITION_LINE_SCHEMA.fields)
    + [T.StructField("fund", T.StringType()), T.StructField("report_epoch", T.LongType()),
       T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])

INGESTED_COLUMNS = (("source_file", "line_no") + POSITION_FIELDS
                    + ("fund", "report_date", "report_epoch", "year", "month"))

# Headings of the two CSV reports, as downstream readers expect them.
RECONCILIATION_HEADINGS = {
    "fund": "FUND NAME", "asset_class": "FINANCIAL TYPE", "instrument_id": "INSTRUMENT IDENTIFIER",
    "year": "YEAR", "month": "MONTH", "price_break": "PRICE BREAK"}
BEST_FUND_HEADINGS = {
    "year": "YEAR", "month": "MONTH", "fund": "FUND NAME", "rate_of_return": "RATE OF RETURN"}

# File statuses, in order of precedence.
FILE_STATUSES = ("unknown_fund", "no_layout", "no_date", "ambiguous_date", "invalid_date", "ok")

# Reasons a valid file is refused, in the order they are checked.
LOAD_REFUSALS = ("duplicate_in_file", "duplicate_in_store", "duplicate_of_file")
