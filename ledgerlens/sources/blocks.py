"""Views of the block export shared by several reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.lines import block_fields


def first_block_times(block_lines: DataFrame) -> DataFrame:
    """One row per block ``number`` with the ``timestamp`` of its first usable line.

    Usable: 19 pieces, an integer number and a timestamp in range.  When several lines hold the
    same number, the one from the smallest ``src_file``, then ``line_no``, wins.
    """
    usable = block_fields(
        block_lines, ["number", ("timestamp", "timestamp")], keep=("src_file", "line_no")
    ).where(F.col("number").isNotNull() & F.col("timestamp").isNotNull())
    first = usable.groupBy("number").agg(F.min(F.struct("src_file", "line_no", "timestamp")).alias("f"))
    return first.select("number", F.col("f.timestamp").alias("timestamp"))


def first_blocks(block_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per integer block ``number`` with ``columns`` as its first line gives them, the one with
    the smallest ``src_file``, then ``line_no``, even where they are NULL."""
    fields = block_fields(block_lines, ["number", *columns], keep=("src_file", "line_no")).where(F.col("number").isNotNull())
    first = fields.groupBy("number").agg(F.min(F.struct("src_file", "line_no", *columns)).alias("first"))
    return first.select("number", *[f"first.{c}" for c in columns])
