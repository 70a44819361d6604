"""Overlap of funds, repeated position keys and lineage, with results written by hand."""

import pytest
from fundrecon.operators.lines import source_file_lineage
from fundrecon.operators.positions import duplicate_positions


def test_repeated_position_keys(spark):
    key = "fund string, year int, month int, symbol string"
    incoming = spark.createDataFrame(
        [("F", 2023, 1, "a", "one"), ("F", 2023, 1, "a", "one"), ("F", 2023, 1, "a", "two"), ("F", 2023, 1, "b", "one"),
         ("F", 2023, 1, "c", "one"), ("F", 2023, 2, "c", "two"), ("F", 2023, 1, None, "one"), ("F", 2023, 1, None, "one"), ("F", 2023, 1, "A", "one")],
        key + ", file_path string")
    stored = spark.createDataFrame([("F", 2023, 1, "b"), ("G", 2023, 1, "c"), ("F", 2023, 1, None)], key)
    assert sorted(map(tuple, duplicate_positions(incoming, stored).collect())) == [
        ("F", 2023, 1, "a", 3, 2, False), ("F", 2023, 1, "b", 2, 1, True)]


def test_lines_keep_the_file_they_came_from(spark):
    raw = spark.createDataFrame([("file:///a/b%20c.csv", 1, "X"), ("file:///a/b%20c.csv", 2, ""), ("plain.csv", 1, None)],
                                "file_path string, line_no int, symbol string")
    assert sorted(map(tuple, source_file_lineage(raw).collect())) == [
        ("file:///a/b%20c.csv", "b%20c.csv", 1, "X"), ("file:///a/b%20c.csv", "b%20c.csv", 2, None), ("plain.csv", "plain.csv", 1, None)]
