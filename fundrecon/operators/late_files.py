"""What files that arrive after a report change in the months it covered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fundrecon.operators.performance import fund_returns, fund_valuation
from fundrecon.operators.positions import join_prices
from fundrecon.schemas import STORE_COLUMNS


def file_values(stored: DataFrame, ingested: DataFrame, monthly: DataFrame) -> DataFrame:
    """Start and end value and realised P/L that each file (null: the store) adds to its fund-month.

    Everything after this works on one row per file instead of one per position.
    """
    rows = stored.select(*STORE_COLUMNS, F.lit(None).cast("string").alias("source_file")).unionByName(
        ingested.select(*STORE_COLUMNS, "source_file"))
    return fund_valuation(join_prices(rows, monthly), keys=("year", "month", "fund", "source_file"))


def late_file_impact(values: DataFrame, files: DataFrame, report_runs: DataFrame) -> DataFrame:
    """Per report run and month that the run before it covered: value and best funds before and after late files.

    values: rows of ``file_values``; files: file_path and landed_at; report_runs: run_id and
    written_at (null: no report).  The runs, about one a month, travel as one array.
    """
    runs = (report_runs.where(F.col("written_at").isNotNull())
            .agg(F.array_sort(F.collect_list(F.struct("written_at", "run_id"))).alias("runs")))
    landed = files.select(F.col("file_path").alias("source_file"), "landed_at")
    # The position of the first run that covers a file; what the store held before counts from the start.
    known = (values.join(landed, "source_file", "left").withColumn("runs", runs.scalar())
             .withColumn("since", F.when(F.col("source_file").isNull(), F.lit(-1)).otherwise(
                 F.size(F.filter("runs", lambda run: run["written_at"] < F.col("landed_at"))))))
    late = (known.where((F.col("since") > 0) & (F.col("since") < F.size("runs")))
            .groupBy("year", "month", F.col("since").alias("run"))
            .agg(F.count(F.lit(1)).alias("n_late_files"), F.first(F.get("runs", F.col("since")))["run_id"].alias("run_id")))

    # Each late run of a month meets that month's files, twice: as they stood before it and after it.
    sides = late.select("year", "month", "run", F.explode(F.array(F.lit(True), F.lit(False))).alias("before"))
    covered = F.col("since") <= F.col("run") - F.col("before").cast("int")
    keys = ["run", "before", "year", "month"]
    worth = fund_valuation_of_files(known.drop("runs").join(sides, ["year", "month"]).where(covered), [*keys, "fund"])
    rates = fund_returns(worth, keys=[*keys, "fund", "mv_end"])
    best = Window.partitionBy(*keys).orderBy(F.col("rate_of_return").desc_nulls_last())
    reported = (rates.withColumn("rank", F.rank().over(best)).groupBy("run", "year", "month").agg(
        F.sum(F.when(F.col("before"), F.col("mv_end"))).alias("value_before"),
        F.sum(F.when(~F.col("before"), F.col("mv_end"))).alias("value_after"),
        F.array_sort(F.collect_list(F.when(F.col("before") & (F.col("rank") == 1), F.col("fund")))).alias("best_before"),
        F.array_sort(F.collect_list(F.when(~F.col("before") & (F.col("rank") == 1), F.col("fund")))).alias("best_after")))
    return (late.join(reported.where(F.size("best_before") > 0), ["run", "year", "month"])
            .select("run_id", "year", "month", "n_late_files", "value_before", "value_after", "best_before", "best_after"))


def fund_valuation_of_files(values: DataFrame, keys: list[str]) -> DataFrame:
    """Fund valuations as the sums of what their files add."""
    return values.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in ("mv_start", "mv_end", "realised_pl")])
