"""Working out each landing file's fund, report date and status from its name.

Files carry their fund and period only in their names.  The fund comes from
the name stem checked against the registry; the date token is found with the
fund's registered regex and read with the fund's layout, because day-first
and month-first layouts share a token shape.  Everything is a native
expression over a table of file paths joined to the (small) registry, so the
work is per file, never per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrecon.functions.dates import epoch_seconds, read_date_by_layout_column
from fundrecon.functions.text import base_name, percent_decode, remove_words, strip_whitespace

# A registry entry with this name is never matched: it marks files whose fund
# could not be told.
UNKNOWN_FUND = "Unknown"


def attribute_fund(files: DataFrame, fund_layouts: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``candidate``, ``fund``, ``date_token``, ``date_layout`` and ``decoded_name``.

    candidate: the base name up to its first '.', percent-decoded, with the
    fund-name noise words deleted and white space stripped.  fund: the
    candidate when it is a registered fund (case matters), else null.
    """
    base = base_name(F.col(path_col))
    stem = F.substring_index(base, ".", 1)
    named = files.withColumns({
        "decoded_name": percent_decode(base),
        "candidate": strip_whitespace(remove_words(percent_decode(stem))),
    })
    registry = (fund_layouts
                .filter(F.col("fund") != F.lit(UNKNOWN_FUND))
                .select(F.col("fund").alias("_registered"), "date_token", "date_layout"))
    joined = named.join(registry, named["candidate"] == registry["_registered"], "left")
    return joined.withColumnRenamed("_registered", "fund")


def attribute_report_date(attributed: DataFrame) -> DataFrame:
    """Add ``matches``, ``report_date``, ``report_epoch``, ``year`` and ``month``.

    matches counts non-overlapping matches of the fund's date token in the
    decoded base name (null without a layout); exactly one match is read by
    the fund's layout, and an impossible date gives null.
    """
    has_layout = F.col("date_layout").isNotNull() & F.col("date_token").isNotNull()
    tokens = F.when(F.col("fund").isNotNull() & has_layout,
                    F.regexp_extract_all(F.col("decoded_name"), F.col("date_token"), F.lit(0)))
    dated = attributed.withColumn("_tokens", tokens)
    matches = F.when(F.col("_tokens").isNotNull(), F.size("_tokens"))
    report_date = F.when(matches == 1, read_date_by_layout_column(
        F.get(F.col("_tokens"), 0), F.col("date_layout")))
    dated = dated.withColumns({"matches": matches.cast("int"), "report_date": report_date})
    return dated.drop("_tokens").withColumns({
        "report_epoch": epoch_seconds(F.col("report_date")),
        "year": F.year("report_date"),
        "month": F.month("report_date"),
    })


def file_status(dated: DataFrame) -> DataFrame:
    """Add ``status``: the first reason a file cannot be attributed, or 'ok'."""
    status = (F.when(F.col("fund").isNull(), F.lit("unknown_fund"))
              .when(F.col("date_layout").isNull() | F.col("date_token").isNull(), F.lit("no_layout"))
              .when(F.col("matches") == 0, F.lit("no_date"))
              .when(F.col("matches") >= 2, F.lit("ambiguous_date"))
              .when(F.col("report_date").isNull(), F.lit("invalid_date"))
              .otherwise(F.lit("ok")))
    return dated.withColumn("status", status)


def classify_files(files: DataFrame, fund_layouts: DataFrame, path_col: str = "file_path") -> DataFrame:
    """One row per file with its fund, report date, period and status."""
    return file_status(attribute_report_date(attribute_fund(files, fund_layouts, path_col)))


def require_valid(classified: DataFrame) -> DataFrame:
    """Strict mode: fail the job on the first file that is not 'ok'.

    The check is a filter, so it runs whatever columns the job goes on to use.
    """
    return classified.filter(F.when(F.col("status") == F.lit("ok"), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("file cannot be attributed ("), F.col("status"),
                               F.lit("): "), F.col("file_path"))).cast("boolean")))


def valid_only(classified: DataFrame) -> DataFrame:
    """Quarantine mode: pass only 'ok' files on."""
    return classified.filter(F.col("status") == F.lit("ok"))


def redated_files(files: DataFrame, fund_layouts: DataFrame, layout_changes: DataFrame) -> DataFrame:
    """Files whose report date under their fund's present layout differs from the one they landed with.

    The layout in force at ``landed_at`` is the fund's last change up to then.  A fund's few
    changes travel as one array, so no file is multiplied by them.
    """
    now = attribute_report_date(attribute_fund(files, fund_layouts)).where(F.col("fund").isNotNull())
    history = layout_changes.groupBy("fund").agg(F.collect_list(
        F.struct("changed_at", "change_id", "date_token", "date_layout")).alias("changes"))
    in_force = F.array_max(F.filter("changes", lambda change: change["changed_at"] <= F.col("landed_at")))
    then = (now.select("file_path", "landed_at", "fund", "decoded_name", F.col("date_layout").alias("new_layout"),
                       F.col("report_date").alias("new_report_date"))
            .join(history, "fund", "left").withColumn("in_force", in_force)
            .withColumns({"date_token": F.col("in_force.date_token"), "date_layout": F.col("in_force.date_layout")}))
    old, new = F.col("report_date"), F.col("new_report_date")
    action = (F.when(old.isNull(), "add").when(new.isNull(), "remove")
              .when(F.trunc(old, "month") != F.trunc(new, "month"), "move").otherwise("redate"))
    return (attribute_report_date(then).where(~old.eqNullSafe(new))
            .select("file_path", "fund", "landed_at", F.col("date_layout").alias("old_layout"), "new_layout",
                    old.alias("old_report_date"), "new_report_date", action.alias("action")))
