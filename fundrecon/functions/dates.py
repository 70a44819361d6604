"""Calendar helpers that do not depend on the session time zone or parser policy."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Layout letters understood by read_date: yyyy year, MM / dd two-digit month
# and day, M / d month and day of one or two digits.
_LAYOUT_FIELDS = (("yyyy", r"([0-9]{4})", "y", 4), ("MM", r"([0-9]{2})", "m", 2),
                  ("dd", r"([0-9]{2})", "d", 2), ("M", r"([0-9]{1,2})", "m", None),
                  ("d", r"([0-9]{1,2})", "d", None))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A date, or null when year, month and day name no calendar day.

    Built through a time-zone-free timestamp, so neither the session zone nor
    the ANSI setting or datetime parser policy changes the result.
    """
    zero = F.lit(0)
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, zero, zero, zero))


def parse_layout(layout: str) -> tuple[str, list[tuple[str, int | None, int]]]:
    """An anchored regex for ``layout`` and its fields as (field, width, offset).

    Width is None for one-or-two-digit fields; offsets are only meaningful
    while every earlier field has a fixed width.
    """
    pattern, fields, i, offset = "^", [], 0, 0
    while i < len(layout):
        for token, regex, field, width in _LAYOUT_FIELDS:
            if layout.startswith(token, i):
                pattern += regex
                fields.append((field, width, offset))
                offset += width or 0
                i += len(token)
                break
        else:
            pattern += re.escape(layout[i])
            offset += 1
            i += 1
    return pattern + "$", fields


def read_date(text: Column, layout: str) -> Column:
    """Read text laid out as ``layout`` (fixed per feed); null when it does not read.

    The anchored regex is the only regex evaluated per row: fixed-width
    layouts take their fields by position, others by counting the separator.
    """
    pattern, fields = parse_layout(layout)
    if all(width for _, width, _ in fields):
        parts = {f: F.substring(text, off + 1, width).cast("int") for f, width, off in fields}
    else:
        literals = {c for c in re.sub("yyyy|MM|dd|M|d", "", layout)}
        if len(literals) == 1:
            separator = literals.pop()
            pieces = [F.substring_index(F.substring_index(text, separator, i + 1), separator, -1) for i in range(len(fields))]
        else:
            pieces = F.split(text, "[^0-9]+")
        parts = {f: pieces[i].cast("int") for i, (f, _, _) in enumerate(fields)}
    return F.when(text.rlike(pattern), date_from_parts(parts["y"], parts["m"], parts["d"]))


def read_date_by_layout_column(token: Column, layout: Column) -> Column:
    """Read a fixed-width token by a per-row layout of dd, MM and yyyy fields.

    The token's digit positions must coincide with the layout's letters and
    every other character must be equal, so '28-02-2023' reads by 'dd-MM-yyyy'
    but not by 'MM_dd_yyyy'.
    """
    token_shape = F.translate(token, "0123456789", "##########")
    layout_shape = F.translate(layout, "yMd", "###")
    shaped = token_shape == layout_shape
    year = F.substring(token, F.instr(layout, "yyyy"), 4).try_cast("int")
    month = F.substring(token, F.instr(layout, "MM"), 2).try_cast("int")
    day = F.substring(token, F.instr(layout, "dd"), 2).try_cast("int")
    complete = (F.instr(layout, "yyyy") > 0) & (F.instr(layout, "MM") > 0) & (F.instr(layout, "dd") > 0)
    return F.when(shaped & complete, date_from_parts(year, month, day))


def epoch_seconds(date: Column) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the date's midnight UTC."""
    return F.unix_date(date).cast("long") * F.lit(SECONDS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def period_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return year * F.lit(12) + month - F.lit(1)


def period_year(index: Column) -> Column:
    return F.floor(index / F.lit(12)).cast("int")


def period_month(index: Column) -> Column:
    return (F.pmod(index, F.lit(12)) + F.lit(1)).cast("int")


def weekdays_after(day: Column, until: Column) -> Column:
    """Number of Monday-to-Friday days in (day, until]."""
    return F.size(F.filter(
        F.sequence(F.date_add(day, 1), F.greatest(until, F.date_add(day, 1))),
        lambda d: ~F.dayofweek(d).isin(1, 7) & (d <= until)))
