"""Running values and as-of joins along the rows of each key, however many rows one key has.

Rows are cut into ranges by key and order, so a busy key spreads over as many tasks as it fills.  Each
range works on its own rows.  What a key brings along from earlier ranges comes from a table with at
most two rows per range: only its first and its last key can continue elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _last(column: str) -> Column:
    return F.last(column, ignorenulls=True)


#: How to fold a column, and how to put what came before together with what is here.
FOLDS = {
    "sum": (F.sum, lambda before, here: F.when(before.isNull(), here).when(here.isNull(), before).otherwise(before + here)),
    "max": (F.max, lambda before, here: F.greatest(before, here)),
    "last": (_last, lambda before, here: F.coalesce(here, before)),
}


def running(df: DataFrame, key: str, order: Sequence[str], values: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` plus, for each name in ``values``, a column folded over the key's rows up to and including this one.

    ``values`` maps new names to a fold (sum, max or last, which skips NULLs) and the column it reads; the new
    column has that column's type.  ``order`` must tell a key's rows apart.  Rows with a NULL key form a key.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    types = {name: df.schema[column].dataType for name, (_, column) in values.items()}
    ranged = df.repartitionByRange(tasks, key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    edges = ranged.groupBy("_range").agg(F.min(F.struct(key)).alias("first"), F.max(F.struct(key)).alias("last"))
    edges = edges.select("_range", F.explode(F.array_distinct(F.array("first", "last"))).alias("_key"))

    here = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[FOLDS[how][0](column).over(here).cast(types[name]).alias(name) for name, (how, column) in values.items()])

    # one or two rows per range
    whole = ranged.withColumn("_key", F.struct(key)).join(F.broadcast(edges), ["_range", "_key"]).groupBy("_range", "_key")
    latest = F.struct(*order)
    ends = whole.agg(*[
        (F.max_by(column, F.when(F.col(column).isNotNull(), latest)) if how == "last" else FOLDS[how][0](column)).cast(types[name]).alias(name)
        for name, (how, column) in values.items()
    ])
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    brought = ends.select(
        F.col("_range").alias("_at"), "_key", *[FOLDS[how][0](name).over(earlier).cast(types[name]).alias(f"_before_{name}") for name, (how, _) in values.items()]
    )
    joined = local.join(F.broadcast(brought), (F.col("_range") == F.col("_at")) & F.struct(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(*df.columns, *[
        FOLDS[how][1](F.col(f"_before_{name}"), F.col(name)).cast(types[name]).alias(name) for name, (how, _) in values.items()
    ])


def as_of_join(left: DataFrame, right: DataFrame, key: str, order: Sequence[str], name: str) -> DataFrame:
    """Every row of ``left`` with ``name``: the key's latest row of ``right`` that is not after it, as a struct.

    Both sides have the columns ``key`` and ``order``, which decide what is earlier; a right row at the same place counts
    as not after.  ``name`` is NULL where the key has no earlier row, and where ``key`` or an ``order`` column of the left row
    is NULL.  Of right rows at the same place, the one whose columns compare largest counts.
    """
    places = [F.col(c) for c in (key, *order)]
    given = reduce(and_, [c.isNotNull() for c in places])
    rows = right.where(given).groupBy(*places).agg(F.max(F.struct(*right.columns)).alias("_right"))
    asks = left.select(*places, F.struct(*left.columns).alias("_left"), F.monotonically_increasing_id().alias("_number"))
    none = F.lit(None)
    line = rows.select(*places, none.cast(asks.schema["_left"].dataType).alias("_left"), F.lit(-1).cast("long").alias("_number"), "_right").unionByName(
        asks.select("*", none.cast(rows.schema["_right"].dataType).alias("_right"))
    )
    found = running(line, key, [*order, "_number"], {name: ("last", "_right")}).where(F.col("_left").isNotNull())
    return found.select("_left.*", F.when(given, F.col(name)).alias(name))
