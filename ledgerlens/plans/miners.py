"""Reports about block production: bytes and blocks per miner, concentration, block fullness,
sizes and the time between blocks.

Miners are piece 9 of a 19-piece block line, compared exactly (case variants differ).  Repeated
lines count each time unless a report says it keeps one line per block number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_key, month_key_label, utc_day
from ledgerlens.operators.neighbours import previous_value
from ledgerlens.operators.ranking import global_rank, rank_top_k, top_k
from ledgerlens.sources.lines import block_fields

TS = ("timestamp", "timestamp")
MINER = ("miner", "raw")


def size_by_miner(block_lines: DataFrame) -> DataFrame:
    """Total bytes and blocks per miner over lines with an integer size."""
    return (
        block_fields(block_lines, [MINER, "size"])
        .where(F.col("size").isNotNull())
        .groupBy("miner")
        .agg(F.sum("size").alias("total_size"), F.count(F.lit(1)).alias("block_count"))
    )


def top_miners_by_size(block_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners with the most bytes mined, ties by miner."""
    return top_k(size_by_miner(block_lines), "total_size", "miner", k).select("miner", "total_size")


def ranked_top_miners(block_lines: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_miners_by_size` with its 1..k rank column."""
    ranked = rank_top_k(size_by_miner(block_lines), "total_size", "miner", k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "miner", "total_size")


def miner_size_ranking(block_lines: DataFrame) -> DataFrame:
    """Every miner with its total bytes, blocks and gap-free rank by bytes (ties by miner)."""
    ranked = global_rank(size_by_miner(block_lines), "total_size", "miner")
    return ranked.select("miner", "total_size", "block_count", F.col("rank").cast("int").alias("rank"))


def top_miners_by_block_count(block_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners with the most non-header 19-piece lines, ties by miner."""
    counts = (
        block_fields(block_lines, [MINER, ("first=number", "raw")])
        .where(F.col("first") != "number")
        .groupBy("miner")
        .agg(F.count(F.lit(1)).alias("block_count"))
    )
    return top_k(counts, "block_count", "miner", k)


def blocks_per_miner_month(block_lines: DataFrame) -> DataFrame:
    """Integer ``month`` key, ``miner`` and its ``blocks`` over lines with a valid timestamp."""
    return (
        block_fields(block_lines, [MINER, TS])
        .where(F.col("timestamp").isNotNull())
        .groupBy(month_key(utc_day("timestamp")).alias("month"), "miner")
        .agg(F.count(F.lit(1)).alias("blocks"))
    )


def miner_monthly_share(block_lines: DataFrame) -> DataFrame:
    """Each miner's blocks and share of all blocks in every UTC month.

    Month totals are a window over the already aggregated (month, miner) rows.
    """
    per = blocks_per_miner_month(block_lines)
    total = F.sum("blocks").over(Window.partitionBy("month"))
    return per.select(
        month_key_label("month").alias("month"), "miner", "blocks", (F.col("blocks") / total).alias("share")
    )


def miner_concentration_by_month(block_lines: DataFrame) -> DataFrame:
    """Blocks, distinct miners, the largest miner's share and the Herfindahl index per month.

    The index is the sum of squared block counts over the squared month total, so it needs one
    aggregate over the (month, miner) counts and no join.
    """
    per = blocks_per_miner_month(block_lines)
    monthly = per.groupBy("month").agg(
        F.sum("blocks").alias("blocks"),
        F.count(F.lit(1)).alias("miners"),
        F.max("blocks").alias("top"),
        F.sum(F.col("blocks").cast("double") * F.col("blocks")).alias("squares"),
    )
    blocks = F.col("blocks").cast("double")
    return monthly.select(
        month_key_label("month").alias("month"),
        F.col("blocks").cast("bigint").alias("blocks"),
        "miners",
        (F.col("top") / blocks).alias("top_miner_share"),
        (F.col("squares") / (blocks * blocks)).alias("hhi"),
    )


def block_gas_utilization_by_month(block_lines: DataFrame) -> DataFrame:
    """Mean ratio of gas used to gas limit, and total gas used, per UTC month."""
    rows = block_fields(block_lines, [TS, "gas_limit", "gas_used"]).where(
        F.col("timestamp").isNotNull() & F.col("gas_used").isNotNull() & (F.col("gas_limit") > 0)
    )
    monthly = rows.groupBy(month_key(utc_day("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("block_count"),
        F.sum("gas_used").alias("total_gas_used"),
        F.avg(F.col("gas_used") / F.col("gas_limit")).alias("avg_utilization"),
    )
    return monthly.select(month_key_label("month").alias("month"), "block_count", "total_gas_used", "avg_utilization")


def monthly_block_size_stats(block_lines: DataFrame) -> DataFrame:
    """Block count and total, mean and largest size in bytes per UTC month."""
    rows = block_fields(block_lines, [TS, "size"]).where(F.col("timestamp").isNotNull() & F.col("size").isNotNull())
    monthly = rows.groupBy(month_key(utc_day("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("block_count"),
        F.sum("size").alias("total_size"),
        F.max("size").alias("max_size"),
    )
    return monthly.select(
        month_key_label("month").alias("month"),
        "block_count",
        "total_size",
        (F.col("total_size") / F.col("block_count")).alias("avg_size"),
        "max_size",
    )


def average_block_interval_by_month(block_lines: DataFrame) -> DataFrame:
    """Mean seconds since the next lower-numbered block held, per UTC month of the later block.

    One block per number (its first line by file, then line).  The predecessor of each block is
    found by :func:`previous_value` over a range partitioning by number, so the whole chain never
    passes through one task.
    """
    usable = block_fields(block_lines, ["number", TS], keep=("src_file", "line_no")).where(
        F.col("number").isNotNull() & F.col("timestamp").isNotNull()
    )
    blocks = usable.groupBy("number").agg(F.min(F.struct("src_file", "line_no", "timestamp")).alias("f")).select(
        "number", F.col("f.timestamp").alias("timestamp")
    )
    with_previous = previous_value(blocks, "number", "timestamp", "previous_timestamp")
    intervals = with_previous.where(F.col("previous_timestamp").isNotNull()).select(
        month_key(utc_day("timestamp")).alias("month"),
        (F.col("timestamp") - F.col("previous_timestamp")).alias("interval"),
    )
    monthly = intervals.groupBy("month").agg(
        F.count(F.lit(1)).alias("block_count"), F.avg("interval").alias("avg_interval_seconds")
    )
    return monthly.select(month_key_label("month").alias("month"), "block_count", "avg_interval_seconds")
