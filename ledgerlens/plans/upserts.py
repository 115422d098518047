"""Monthly transaction figures maintained by merging batches of whole export files.

Each merge appends its files' monthly contributions (line count and exact Wei) to the store under
a new merge folder, stamped with the merge time, and never rewrites earlier merges.  Readers take,
for every file, the contributions of the latest merge that held it, so merging a batch again
leaves the result unchanged and a newer export of the same file replaces the older one.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_key, month_key_label, utc_day
from ledgerlens.sources.lines import transaction_fields

TS = ("block_timestamp", "timestamp")


def merge_stamp() -> str:
    """A sortable, unique name for one merge: UTC time, then a random suffix."""
    moment = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{moment}-{uuid.uuid4().hex[:8]}"


def latest_merge_per_file(stored: DataFrame) -> DataFrame:
    """Rows of ``stored`` from the latest merge of each ``src_file``."""
    newest = stored.groupBy("src_file").agg(F.max("merge").alias("merge"))
    return stored.join(newest, ["src_file", "merge"], "left_semi")


def file_contributions(batch_lines: DataFrame) -> DataFrame:
    """Per (file, month): counted lines and their exact value sum."""
    rows = transaction_fields(batch_lines, [TS, "value"], keep=("src_file",)).where(
        F.col("block_timestamp").isNotNull() & F.col("value").isNotNull()
    )
    return rows.groupBy("src_file", month_key(utc_day("block_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("value").cast("decimal(38,0)").alias("total_value_wei")
    )


def merge_monthly_batch(batch_lines: DataFrame, store_path: str) -> str:
    """Merge one batch of whole export files into the store; returns the new merge's folder."""
    stamp = merge_stamp()
    folder = f"{store_path.rstrip('/')}/merge={stamp}"
    file_contributions(batch_lines).write.mode("errorifexists").parquet(folder)
    return folder


def monthly_stats(spark: SparkSession, store_path: str) -> DataFrame:
    """The maintained monthly table: count, exact Wei total and mean value per UTC month.

    The store holds a few rows per file and merge, one per month that the file touches.
    """
    stored = latest_merge_per_file(spark.read.parquet(store_path))
    monthly = stored.groupBy("month").agg(
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.sum("total_value_wei").cast("decimal(38,0)").alias("total_value_wei"),
    )
    return monthly.select(
        month_key_label("month").alias("month"),
        "transaction_count",
        "total_value_wei",
        (F.col("total_value_wei").cast("double") / F.col("transaction_count")).alias("avg_value_wei"),
    )
