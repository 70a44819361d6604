"""Typing raw position file lines.

Lines arrive as text.  Fields bind by position to a target schema; text
fields keep their value exactly (empty text becomes null) and number fields
become numbers only when they are plain decimals, so bad values load as null
instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundrecon.functions.numbers import parse_decimal_text
from fundrecon.functions.text import base_name, empty_to_null
from fundrecon.schemas import POSITION_LINE_SCHEMA, RAW_LINE_FIELDS, STORE_DERIVED_COLUMNS


def _typed(raw: Column, field: T.StructField) -> Column:
    if isinstance(field.dataType, T.StringType):
        value = empty_to_null(raw)
    elif isinstance(field.dataType, T.NumericType):
        value = parse_decimal_text(raw, field.dataType.simpleString())
    else:
        value = empty_to_null(raw).try_cast(field.dataType)
    return value.alias(field.name)


def bind_by_position(raw: DataFrame, target: T.StructType, raw_fields: Sequence[str] = RAW_LINE_FIELDS,
                     keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Bind the raw text fields, in file order, to ``target``'s names and types.

    Fields of ``target`` beyond those of the lines are null.
    """
    typed = [_typed(F.col(name), field) for name, field in zip(raw_fields, target.fields)]
    typed += [F.lit(None).cast(field.dataType).alias(field.name) for field in target.fields[len(raw_fields):]]
    return raw.select(*[F.col(c) for c in keep], *typed)


def scan_position_lines(raw: DataFrame, keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Position lines with the fixed eight-column schema."""
    return bind_by_position(raw, POSITION_LINE_SCHEMA, keep=keep)


def target_read_schema(store_schema: T.StructType,
                       derived: Sequence[str] = STORE_DERIVED_COLUMNS) -> T.StructType:
    """The store's columns, in order, less those that come from the file name."""
    return T.StructType([f for f in store_schema.fields if f.name not in derived])


def scan_with_target_schema(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Position lines typed by the position store's own schema, read at run time."""
    return bind_by_position(raw, target_read_schema(store.schema))


def source_file_lineage(raw: DataFrame) -> DataFrame:
    """Tag each line with its file URI and (still percent-encoded) file name."""
    return raw.select(
        F.col("file_path").alias("source_file"),
        base_name(F.col("file_path")).alias("file_name"),
        "line_no",
        empty_to_null(F.col("symbol")).alias("symbol"))


def invalid_position_lines(raw: DataFrame) -> DataFrame:
    """Lines with no asset class or with a number field that does not read."""
    checks = [F.when(empty_to_null(F.col("financial_type")).isNull(), F.lit("financial_type"))]
    checks += [F.when(parse_decimal_text(F.col(n)).isNull(), F.lit(n))
               for n in ("price", "quantity", "realised_pl", "market_value")]
    flagged = raw.select("file_path", "line_no", F.filter(F.array(*checks), lambda x: x.isNotNull())
                         .alias("bad_fields"))
    return flagged.filter(F.size("bad_fields") > 0)
