"""Deciding which position files load, under the store's uniqueness rule.

The store allows a position key (fund, year, month, symbol) once; rows with
no symbol are exempt.  Files are taken in arrival order and load whole or not
at all.  A valid file is refused when a key occurs twice in it, when a key is
already in the store, or when a key came from a file loaded before it.

The last rule makes the decision sequential, but only among files of the
same fund-month, since the key contains fund, year and month.  The plan is
one chain of aggregations, so the lines are read once.  Files are few beside
their lines and are broadcast:

1. lines, counted per key and file, with the store's keys of the same
   fund-months as further rows;
2. per key: the files that hold it, those that repeat it, and whether the
   store has it.  A group holds one entry per file, not per line;
3. per fund-month: the distinct answers of step 2.  Most keys of a file give
   the same one, so a fund-month keeps a few rows for its few files;
4. each fund-month's files are walked in arrival order with a native
   ``aggregate``, loading a file unless one of those answers refuses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["fund", "year", "month", "symbol"]
PERIOD = ["fund", "year", "month"]
FILE = "struct<arrival:timestamp,file_path:string>"


def _file(arrival: str = "arrival", path: str = "file_path") -> Column:
    return F.struct(F.col(arrival).alias("arrival"), F.col(path).alias("file_path"))


def _key_holders(ok: DataFrame, lines: DataFrame, stored_keys: DataFrame, loaded_keys: DataFrame | None) -> DataFrame:
    """Per key of the files: ``files`` holding it, ``repeated`` in, ``in_store`` and the first ``prior`` file."""
    def tagged(rows: DataFrame, file: Column, origin: str) -> DataFrame:
        return rows.where(F.col("symbol").isNotNull()).select(*KEY, file.alias("file"), F.lit(origin).alias("origin"))

    ok, periods = F.broadcast(ok), F.broadcast(ok.select(*PERIOD).distinct())
    rows = tagged(lines.select("file_path", "symbol").join(ok, "file_path"), _file(), "new")
    rows = rows.unionByName(tagged(stored_keys.join(periods, PERIOD, "left_semi"), F.lit(None).cast(FILE), "store"))
    if loaded_keys is not None:
        rows = rows.unionByName(tagged(loaded_keys.join(periods, PERIOD, "left_semi"), _file("arrival", "source_file"), "loaded"))
    new = F.col("origin") == "new"
    return (rows.groupBy(*KEY, "file", "origin").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*KEY).agg(
                F.array_sort(F.collect_list(F.when(new, F.col("file")))).alias("files"),
                F.array_sort(F.collect_list(F.when(new & (F.col("n") > 1), F.col("file")))).alias("repeated"),
                F.bool_or(F.col("origin") == "store").alias("in_store"),
                F.min(F.when(F.col("origin") == "loaded", F.col("file"))).alias("prior"))
            .where(F.size("files") > 0))


def plan_file_loads(files: DataFrame, lines: DataFrame, stored_keys: DataFrame,
                    loaded_keys: DataFrame | None = None) -> DataFrame:
    """Decide the outcome of every file.

    files: file_path, status, fund, year, month, arrival (orderable; ties by path).
    lines: file_path, symbol, one row per data line.
    stored_keys: fund, year, month, symbol of rows already in the store.
    loaded_keys: fund, year, month, symbol, source_file, arrival of rows that
        earlier runs loaded from files; optional.

    Returns file_path, outcome ('loaded', a file status, or a refusal reason)
    and first_conflict_file (for 'duplicate_of_file').
    """
    ok = files.where(F.col("status") == "ok").select("file_path", "arrival", *PERIOD)
    answers = ["files", "repeated", "in_store", "prior"]
    held = _key_holders(ok, lines, stored_keys, loaded_keys).select(*PERIOD, *answers)
    # Every file is listed once more, so that one without any key is walked too.
    listed = ok.select(*PERIOD, F.array(_file()).alias("files"), F.array().cast(f"array<{FILE}>").alias("repeated"),
                       F.lit(False).alias("in_store"), F.lit(None).cast(FILE).alias("prior"))
    months = (held.unionByName(listed).distinct()
              .groupBy(*PERIOD).agg(F.collect_list(F.struct(*answers)).alias("keys"))
              .withColumn("queue", F.array_sort(F.array_distinct(F.flatten("keys.files")))))

    def keys_of(file: Column) -> Column:
        return F.filter("keys", lambda key: F.array_contains(key["files"], file))

    def refusal(file: Column) -> Column:
        return (F.when(F.exists("keys", lambda key: F.array_contains(key["repeated"], file)), F.lit("duplicate_in_file"))
                .when(F.exists(keys_of(file), lambda key: key["in_store"]), F.lit("duplicate_in_store"))
                .when(F.exists(keys_of(file), lambda key: key["prior"].isNotNull()), F.lit("duplicate_of_file")))

    judged = months.withColumn("queue", F.transform("queue", lambda file: F.struct(
        file.alias("file"), refusal(file).alias("refusal"),
        F.array_min(F.transform(keys_of(file), lambda key: key["prior"])).alias("prior"))))
    walked = judged.withColumn("loaded", F.aggregate(
        F.filter("queue", lambda entry: entry["refusal"].isNull()), F.array().cast(f"array<{FILE}>"),
        lambda loaded, entry: F.when(
            F.exists(keys_of(entry["file"]), lambda key: F.arrays_overlap(key["files"], loaded)), loaded)
        .otherwise(F.array_append(loaded, entry["file"]))))
    entries = walked.select(F.explode("queue").alias("entry"), "keys", "loaded").select("entry.*", "keys", "loaded")
    is_loaded = F.array_contains("loaded", F.col("file"))
    blocker = F.array_min(F.array_intersect(F.flatten(keys_of(F.col("file"))["files"]), F.col("loaded")))
    outcome = F.coalesce("refusal", F.when(is_loaded, F.lit("loaded")).otherwise(F.lit("duplicate_of_file")))
    decided = entries.select(F.col("file.file_path").alias("file_path"), outcome.alias("outcome"),
                             F.when(outcome == "duplicate_of_file", F.coalesce("prior", blocker))["file_path"]
                             .alias("first_conflict_file"))
    others = files.where(F.col("status") != "ok").select(
        "file_path", F.col("status").alias("outcome"), F.lit(None).cast("string").alias("first_conflict_file"))
    return decided.unionByName(others)
