"""Batch jobs over position lines and the position store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.operators import lines, positions
from fundrecon.plans.run import run_for


def scan_position_files(spark: SparkSession, folder: str) -> DataFrame:
    """All position lines, typed with the fixed eight-column schema."""
    return run_for(spark, folder).scanned_lines


def scan_with_target_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Position lines typed by the position store's schema as it is at run time."""
    run = run_for(spark, folder)
    return lines.scan_with_target_schema(run.tables.holding_lines, run.tables.stored_positions)


def source_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return lines.source_file_lineage(run_for(spark, folder).tables.holding_lines)


def invalid_position_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.invalid_position_lines(run_for(spark, folder).tables.holding_lines)


def stored_positions_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole position store, every column; the scan splits across tasks by file blocks."""
    return run_for(spark, folder).tables.stored_positions


def ingest_position_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows ingestion appends: every line of each file that loads, in one batch plan."""
    return run_for(spark, folder).ingested


def append_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The position store after ingestion: stored rows plus appended rows."""
    return run_for(spark, folder).positions


def duplicate_positions(spark: SparkSession, folder: str) -> DataFrame:
    run = run_for(spark, folder)
    return positions.duplicate_positions(run.incoming_keys(), run.tables.stored_positions)


def quarantine_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file ingestion refuses, with the reason and its number of lines."""
    run = run_for(spark, folder)
    counts = run.tables.holding_lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    refused = run.decided_files.filter(F.col("outcome") != F.lit("loaded"))
    return (refused.join(counts, "file_path", "left")
            .select("file_path", "fund", "report_date", F.col("outcome").alias("reason"),
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "first_conflict_file"))


def ingestion_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: fund, report date, outcome, lines and rows loaded."""
    run = run_for(spark, folder)
    counts = run.tables.holding_lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    joined = run.decided_files.join(counts, "file_path", "left")
    n_lines = F.coalesce("n_lines", F.lit(0))
    return joined.select("file_path", "landed_at", "fund", "report_date", "outcome",
                         n_lines.alias("n_lines"),
                         F.when(F.col("outcome") == F.lit("loaded"), n_lines).otherwise(F.lit(0))
                         .cast("long").alias("n_loaded"))
