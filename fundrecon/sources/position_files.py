"""Reading position CSV files from a landing folder, with file and line lineage.

Files are read as text and each line parsed with ``from_csv`` against the
fixed eight-field schema, so fields bind by position and headings are never
used, nothing is inferred, and header-only files still show up (as their
header line).  Line numbers come from the file's block offsets: a split of a
file is read in order inside one task, so a line's number is the count of
lines in earlier blocks plus its position in its block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fundrecon.functions.text import percent_decode
from fundrecon.operators.lines import scan_position_lines
from fundrecon.schemas import RAW_LINE_FIELDS

# A monthly file may be copied in long after it was written; the file
# source must not skip it for being old.
MAX_FILE_AGE = "36500d"

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list the files of a micro-batch in one task for each core, unless it has a number set.

    Spark lists the files of every batch again, by default in a task for every file, and starting
    those takes far longer than the listing.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))


def _with_metadata(df: DataFrame) -> DataFrame:
    return df.select("value", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("arrival"),
                     F.col("_metadata.file_block_start").alias("block_start"))


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of every file under ``folder``: value, file_path, arrival, block_start."""
    return _with_metadata(spark.read.option("recursiveFileLookup", "true").text(folder))


def stream_landing_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                          ) -> DataFrame:
    """Streaming read of new files under ``folder``, oldest first."""
    list_in_few_tasks(spark)
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_metadata(reader.load(folder))


def number_lines(raw: DataFrame) -> DataFrame:
    """Add line_index (0 for the header) to text lines carrying file_path and block_start.

    Must be applied directly over the scan, before any shuffle.  The lines stay where they were
    read: only the table of file blocks, with one row for each, goes to every executor.
    """
    seq = raw.withColumn("_seq", F.monotonically_increasing_id())
    blocks = seq.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = seq.join(F.broadcast(blocks), ["file_path", "block_start"])
    return numbered.select("file_path", "arrival", "value",
                           (F.col("_before") + F.col("_seq") - F.col("_first")).cast("int").alias("line_index"))


def landing_file_list(numbered: DataFrame) -> DataFrame:
    """One row per file seen: file_path and its arrival (modification) time."""
    return numbered.groupBy("file_path").agg(F.max("arrival").alias("arrival"))


def _same_path(uri: Column) -> Column:
    """One spelling for a file's URI: percent-decoded, and with one slash after the scheme instead of three."""
    return F.regexp_replace(percent_decode(uri), "^([A-Za-z0-9+.-]+):/+", "$1:/")


def with_landing_times(files: DataFrame, listing: DataFrame, column: str = "arrival") -> DataFrame:
    """Take each file's arrival from ``listing(file_path, landed_at)``, the first one if it has several.

    A copied file often keeps the modification time of its original, so that time says little
    about when the file arrived; it only counts for files that the listing doesn't have.
    """
    landed = listing.groupBy(_same_path(F.col("file_path")).alias("_path")).agg(F.min("landed_at").alias("_landed"))
    return (files.withColumn("_path", _same_path(F.col("file_path"))).join(landed, "_path", "left")
            .withColumn(column, F.coalesce("_landed", column)).drop("_path", "_landed"))


def raw_data_lines(numbered: DataFrame, fields: Sequence[str] = RAW_LINE_FIELDS) -> DataFrame:
    """Data lines (header skipped) as raw text fields, with file_path and line_no.

    Fields that a line doesn't have are null.
    """
    ddl = ", ".join(f"`{name}` STRING" for name in fields)
    parsed = (numbered.filter(F.col("line_index") >= 1)
              .select("file_path", F.col("line_index").alias("line_no"),
                      F.from_csv(F.col("value"), ddl, {"escape": "\""}).alias("_f")))
    return parsed.select("file_path", "line_no", *[F.col(f"_f.`{n}`").alias(n) for n in fields])


def scan_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed position lines of every file under ``folder`` (batch)."""
    return scan_position_lines(raw_data_lines(number_lines(read_landing_folder(spark, folder))))
