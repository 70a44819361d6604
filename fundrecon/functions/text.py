"""Text helpers for file names and position fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words funds put around their name in file names; deleted in this order,
# wherever they occur in the name.
FUND_NAME_NOISE = ("Fund", "mend-report", "Report-of-", "rpt-", "TT_monthly_")


def base_name(path: Column) -> Column:
    """The part of a path or URI after its last '/'."""
    return F.substring_index(path, "/", -1)


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes as UTF-8, keeping '+' literal; undecodable text stays as given."""
    escaped_plus = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(escaped_plus), text)


def strip_whitespace(text: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def remove_words(text: Column, words=FUND_NAME_NOISE) -> Column:
    for word in words:
        text = F.replace(text, F.lit(word), F.lit(""))
    return text


def empty_to_null(text: Column) -> Column:
    return F.when(text != F.lit(""), text)
