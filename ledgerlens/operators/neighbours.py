"""The previous row in a global order, without a single-partition window.

Rows are range-partitioned on the order key; each partition looks up its predecessor locally,
and the first row of every partition takes the last row of the nearest non-empty earlier
partition from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, key: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: ``value`` of the row with the next smaller ``key`` (keys unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key)).select("*", F.spark_partition_id().alias("_part"))
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("_part").orderBy(key)
    with_local = ranged.withColumn(name, F.lag(value).over(local))
    last = ranged.groupBy("_part").agg(F.max_by(value, key).alias("_last"), F.min(key).alias("_first_key"))
    carried = last.select(
        "_part",
        F.last("_last", ignorenulls=True)
        .over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
        "_first_key",
    )
    joined = with_local.join(F.broadcast(carried), "_part")
    fill = F.when(F.col(key) == F.col("_first_key"), F.col("_carry")).otherwise(F.col(name))
    return joined.select(*df.columns, fill.alias(name))


def running_max_before(df: DataFrame, key: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the largest ``value`` over all rows with a smaller ``key`` (keys unique).

    Each range partition takes a running maximum over its own rows; the maxima of all earlier
    partitions come from a table with one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key)).select("*", F.spark_partition_id().alias("_part"))
    ranged = ranged.checkpoint(eager=True)
    earlier = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(earlier))
    per_part = ranged.groupBy("_part").agg(F.max(value).alias("_part_max"))
    carried = per_part.select(
        "_part",
        F.max("_part_max").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = local.join(F.broadcast(carried), "_part")
    return joined.select(*df.columns, F.greatest(F.col("_local"), F.col("_carry")).alias(name))
