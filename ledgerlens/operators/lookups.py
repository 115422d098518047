"""Adding columns from a lookup table to facts whose keys are badly skewed.

A plain join sends every fact of one key, and every fact without a key, to a single task.  Here the
keys that alone would fill a task are found first.  There are at most as many of them as partitions,
so their lookup rows are broadcast, and their facts are spread evenly over the tasks of the join that
serves all other keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(facts: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """Every row of ``facts`` once, with the columns of its ``key``'s row in ``table`` (NULL without one).

    ``table`` has a column ``key`` without repeats.  ``facts`` is read twice, so pass a stored table.
    """
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = [c for c in table.columns if c != key]
    rows = table.select(F.col(key).alias("looked_up"), F.struct(*values).alias("row"))

    counts = facts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("frequent")).agg(F.count(F.lit(1)).alias("n"))
    total = facts.agg(F.count(F.lit(1))).scalar()
    frequent = counts.where(F.col("n") >= total / F.lit(tasks)).select("frequent").checkpoint()
    their_rows = rows.join(F.broadcast(frequent), F.col("frequent") == F.col("looked_up")).select(
        "looked_up", F.col("row").alias("frequent_row")
    )
    known = frequent.join(F.broadcast(their_rows), F.col("frequent") == F.col("looked_up"), "left").drop("looked_up")

    # only facts on spread 0 can meet a row of the table; the others just need a task
    alone = F.col("frequent").isNotNull() | F.col(key).isNull()
    spread = F.when(alone, 1 + F.pmod(F.xxhash64(*facts.columns), F.lit(tasks * 8))).otherwise(F.lit(0))
    marked = facts.join(F.broadcast(known), F.col(key) == F.col("frequent"), "left").withColumn("spread", spread)
    joined = marked.join(
        rows.withColumn("only", F.lit(0).cast("bigint")),
        (F.col(key) == F.col("looked_up")) & (F.col("spread") == F.col("only")),
        "left",
    )
    found = F.coalesce("row", "frequent_row")
    return joined.select(*facts.columns, *[found[c].alias(c) for c in values])
