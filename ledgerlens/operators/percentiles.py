"""Exact nearest-rank percentiles per group that never load a whole group into one task.

1. Rows are reduced to a histogram of (group, value, count); repeated values collapse on each
   executor before any shuffle.
2. The histogram is range-partitioned on (group, value), so a very large group is spread over
   several contiguous chunks, and checkpointed so every later step sees the same chunks.
3. A small table of per-chunk counts gives, by prefix sums, the number of rows before each chunk
   and hence the chunk holding each target rank.
4. Only the chunks holding a target are scanned again, with a running count inside the chunk.

The nearest-rank ``p`` percentile of ``n`` values is the smallest value ``v`` such that at least
``ceil(p * n)`` values are at most ``v``; ``p * n`` is computed in exact decimal arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame, group: Sequence[str], value: str, probabilities: dict[str, float], chunks: int | None = None
) -> DataFrame:
    """One row per group: ``n`` (rows), ``min``/``max`` of ``value`` and one column per entry of
    ``probabilities`` (output name to probability in (0, 1])."""
    group = list(group)
    spark = df.sparkSession
    chunks = chunks or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = (
        hist.repartitionByRange(chunks, *group, value)
        .select("*", F.spark_partition_id().alias("_chunk"))
        .checkpoint(eager=True)
    )
    per_chunk = ranged.groupBy(*group, "_chunk").agg(F.sum("_c").alias("_chunk_n"))
    order = Window.partitionBy(*group).orderBy("_chunk")
    per_chunk = per_chunk.select(
        *group,
        "_chunk",
        "_chunk_n",
        F.coalesce(F.sum("_chunk_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_chunk_n").over(Window.partitionBy(*group)).alias("_n"),
    )
    targets = per_chunk.select(
        *group,
        "_chunk",
        "_before",
        "_chunk_n",
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("name"),
                        F.ceil(F.lit(Decimal(str(p))).cast("decimal(20,10)") * F.col("_n")).cast("bigint").alias("target"),
                    )
                    for name, p in probabilities.items()
                ]
            )
        ).alias("_t"),
    ).where((F.col("_t.target") > F.col("_before")) & (F.col("_t.target") <= F.col("_before") + F.col("_chunk_n")))
    wanted = targets.select(*group, "_chunk", "_before", F.col("_t.name").alias("_name"), F.col("_t.target").alias("_target"))
    local = Window.partitionBy(*group, "_chunk").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = (
        ranged.join(wanted.select(*group, "_chunk").distinct(), [*group, "_chunk"], "left_semi")
        .select(*group, "_chunk", value, F.sum("_c").over(local).alias("_upto"))
    )
    hits = (
        scanned.join(wanted, [*group, "_chunk"])
        .where(F.col("_before") + F.col("_upto") >= F.col("_target"))
        .groupBy(*group, "_name")
        .agg(F.min(value).alias("_v"))
    )
    picked = hits.groupBy(*group).pivot("_name", list(probabilities)).agg(F.first("_v"))
    extremes = ranged.groupBy(*group).agg(
        F.sum("_c").alias("n"), F.min(value).alias("min"), F.max(value).alias("max")
    )
    return extremes.join(picked, group, "left")
