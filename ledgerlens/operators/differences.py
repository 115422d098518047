"""What differs between two versions of a large table, counting repeated rows.

Both versions are first reduced to small digests, one for each part of a group.  Only rows in parts whose
digests differ are then compared, so the text of equal parts is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many differing parts, their names (a few bytes each) are sent to every executor.
MOST_BROADCAST_PARTS = 500_000


def copy_differences(old: DataFrame, new: DataFrame, group: str, value: str, parts: int = 256) -> DataFrame:
    """Every distinct ``value`` of a ``group`` whose number of copies differs, with ``old_copies`` and ``new_copies``.

    The order of rows plays no role, and NULL equals NULL.  A part's digest adds up two 64-bit hashes of each of its
    values and their number, so equal digests stand for equal parts.
    """
    def version(table: DataFrame, sign: int) -> DataFrame:
        part = F.pmod(F.xxhash64(value), F.lit(parts)).cast("int")
        return table.select(F.col(group).alias("group"), F.col(value).alias("value"), part.alias("part"), F.lit(sign).cast("long").alias("sign"))

    both = version(old, -1).unionByName(version(new, 1))
    halves = [half for h in (F.xxhash64("value"), F.xxhash64(F.lit(1), "value")) for half in (F.shiftright(h, 32), h.bitwiseAND(0xFFFFFFFF))]
    sums = [F.sum(F.col("sign") * half).alias(f"sum_{i}") for i, half in enumerate([F.lit(1), *halves])]
    digests = both.groupBy("group", "part").agg(*sums)
    differing = digests.where(" OR ".join(f"sum_{i} <> 0" for i in range(len(sums)))).select(F.col("group").alias("_group"), F.col("part").alias("_part")).checkpoint()
    if differing.count() <= MOST_BROADCAST_PARTS:
        differing = F.broadcast(differing)
    suspects = both.join(differing, F.col("group").eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")), "left_semi")
    copies = suspects.groupBy("group", "value").agg(F.count_if(F.col("sign") < 0).alias("old_copies"), F.count_if(F.col("sign") > 0).alias("new_copies"))
    return copies.where("old_copies <> new_copies").select(F.col("group").alias(group), F.col("value").alias(value), "old_copies", "new_copies")
