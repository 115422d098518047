"""Transactions meet their blocks while both exports arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.quality import ingest_blocks, ingest_transactions
from ledgerlens.streaming.jobs import append_to_table

KEY = ("src_file", "line_no")
BLOCK = "struct<src_file: string, line_no: bigint, miner: string, size: bigint, gas_used: bigint>"


def transactions_with_blocks(spark: SparkSession, tx_lines: DataFrame, block_lines: DataFrame, sink_path: str, checkpoint: str) -> DataFrame:
    """Every typed transaction line with the miner, size and gas of its block, whichever of the two came first.

    A transaction is written at once without its block, and again when the block is known.  Both sides wait for each other
    without a time limit, so nothing is too late: the join keeps three columns of each transaction and five of each block,
    on disk if the session uses the RocksDB state store.  If several block lines carry a hash, the one from the smallest
    file, then line, counts in the end.
    """
    transactions = ingest_transactions(tx_lines).select(*KEY, "hash", "block_hash", "block_timestamp")
    blocks = ingest_blocks(block_lines).select(F.col("hash").alias("block_hash"), F.struct(*KEY, "miner", "size", "gas_used").cast(BLOCK).alias("block"))
    # a NULL hash has no partner; left in, all such lines would wait in one task
    waiting = transactions.select(*KEY, "block_hash").where(F.col("block_hash").isNotNull())
    met = waiting.join(blocks.where(F.col("block_hash").isNotNull()), "block_hash").select(*KEY, "block")
    arrived = transactions.withColumn("block", F.lit(None).cast(BLOCK))
    return current_blocks(append_to_table(spark, arrived.unionByName(met, allowMissingColumns=True), sink_path, checkpoint))


def current_blocks(written: DataFrame) -> DataFrame:
    """One row per transaction line, with the first of the blocks written for it so far."""
    rows = written.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in ("hash", "block_hash", "block_timestamp")], F.min("block").alias("block"))
    return rows.select(
        *KEY, "hash", "block_hash", "block_timestamp", "block.miner", F.col("block.size").alias("block_size"), F.col("block.gas_used").alias("block_gas_used")
    )
