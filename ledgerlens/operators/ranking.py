"""Top-k and ranking with a total order.

Ties are always broken by a key so that every result has one defined order.  Top-k plans as a
per-partition heap followed by a merge of k rows (``TakeOrderedAndProject``); ranks of a top-k
result are numbered after the cut, so only k rows ever meet in one task.  A full ranking of a
large table numbers rows inside range partitions and adds per-partition offsets, so no single
task sees the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc(), *[F.col(k).asc() for k in keys]]


def top_k(df: DataFrame, measure: str, keys: str | Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``keys`` ascending, in that order."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(*_order(measure, keys)).limit(k)


def rank_top_k(df: DataFrame, measure: str, keys: str | Sequence[str], k: int, name: str = "rank") -> DataFrame:
    """:func:`top_k` plus a 1-based ``rank`` column numbered in that order."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    top = top_k(df, measure, keys, k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*_order(measure, keys))))


def top_k_per_group(
    df: DataFrame, group: str | Sequence[str], measure: str, keys: str | Sequence[str], k: int, name: str = "rank"
) -> DataFrame:
    """The ``k`` largest rows of every group, with a distinct 1-based rank per group.

    The rank filter lets Spark keep only k rows per group on each executor before the shuffle.
    """
    group = [group] if isinstance(group, str) else list(group)
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = Window.partitionBy(*group).orderBy(*_order(measure, keys))
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)


def global_rank(df: DataFrame, measure: str, keys: str | Sequence[str], name: str = "rank") -> DataFrame:
    """Every row numbered 1..n by ``measure`` descending, ties by ``keys``, without one big task.

    Rows are range-partitioned and sorted; each partition numbers its own rows, and a small table
    of per-partition row counts supplies the offset of each partition.  The numbered rows are
    checkpointed first so that counting and numbering see the same partitioning.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ordered = df.orderBy(*_order(measure, keys)).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    )
    ordered = ordered.checkpoint(eager=True)
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.select(
        *[c for c in df.columns],
        (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("int").alias(name),
    )
