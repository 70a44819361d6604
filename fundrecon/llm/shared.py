"""Small helpers the corpus operators share: durable intermediates and bounded Arrow slices."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Text bytes that a task turns into arrays at a time; bounds the memory of the numpy steps.
SLICE_BYTES = 4 << 20
#: Ids that may be broadcast (8 bytes each); a larger set is joined by shuffle instead.
BROADCAST_IDS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that ``spark.checkpoint.dir`` names.

    A local session without that setting gets a temporary folder; a cluster must name a shared one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder.

    Later steps read the written copy, so a lost executor costs no recomputation.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def with_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``ids`` (one column of the same name).

    ``ids`` should be cheap to read twice: it is counted, and broadcast only up to
    ``BROADCAST_IDS`` rows.
    """
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, column, "left_semi")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its row boundaries (one more than rows); nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    start, rows = column.offset, len(column)
    bounds = np.frombuffer(column.buffers()[1], np.int64, rows + 1, start * 8) if rows else np.zeros(1, np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` with about ``most`` bytes of text each, one row at least."""
    _, bounds = utf8(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def annotated(df: DataFrame, text_column: str, fields: str,
              describe: Callable[[pa.Array], dict[str, pa.Array]]) -> DataFrame:
    """Columns ``row`` (the whole input row as a struct) and ``fields`` (a schema) that
    ``describe`` computes from the texts, for a bounded slice of an Arrow batch at a time."""
    schema = StructType([StructField("row", df.schema), *StructType.fromDDL(fields).fields])
    names = schema.names[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            batch = pa.RecordBatch.from_arrays([row, row.field(text_column)], ["row", "text"])
            for part in slices(batch, "text"):
                found = describe(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("row"), *(found[n] for n in names)], ["row", *names])

    return df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row")).mapInArrow(run, schema)

