"""CSV report sink: a headed folder of unordered part files, replaced on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv_report(df: DataFrame, dest: str, headings: dict[str, str]) -> None:
    """Write ``df`` with its columns renamed to ``headings``, replacing ``dest``.

    Tasks write their own part files; no coalesce funnels the report through one task.
    """
    renamed = df.select(*[F.col(c).alias(h) for c, h in headings.items()])
    (renamed.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(dest))


def read_csv_report(spark: SparkSession, path: str, headings: dict[str, str],
                    schema: T.StructType) -> DataFrame:
    """Read a report back with the given column types, restoring the column names."""
    by_heading = T.StructType([T.StructField(headings[f.name], f.dataType) for f in schema.fields])
    df = spark.read.schema(by_heading).option("header", True).option("enforceSchema", False).csv(path)
    return df.select(*[F.col(headings[f.name]).alias(f.name) for f in schema.fields])
