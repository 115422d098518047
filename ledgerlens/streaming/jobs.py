"""Streaming jobs over arriving transaction lines.

Every job keeps its state and progress in a checkpoint folder, so a stopped query resumes where
it left off.  Running aggregates without a lateness limit use complete output: each micro-batch
writes the whole current table to a folder of its own and readers take the newest one.  Append
jobs write to a file sink whose commit log makes each row appear once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_week_key, month_week_key_label, utc_day
from ledgerlens.functions.units import gwei_rounded_mean
from ledgerlens.plans.quality import reject_transaction_lines
from ledgerlens.sources.lines import transaction_fields
from ledgerlens.sources.scams import normalise_address, parse_scam_reports, scam_addresses

TS = ("block_timestamp", "timestamp")

INCREMENTAL_COLUMNS = [
    "src_file", "line_no", "hash", "block_number", "from_address", "to_address", "value", "gas",
    "gas_price", "input", "block_timestamp",
]


def _batch_into(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def running_result(stream: DataFrame, result_path: str, checkpoint: str) -> None:
    """Run a complete-mode aggregate over all available input.

    Each micro-batch writes the whole current table to its own ``batch_id`` folder under
    ``result_path``; a batch re-run after a stop rewrites only its own folder.
    """
    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(_batch_into(result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def latest_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The table written by the newest micro-batch of :func:`running_result`."""
    batches = spark.read.parquet(result_path)
    newest = batches.agg(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == newest).drop("batch_id")


def append_to_table(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Appends all available rows of ``stream`` to a table, each once even across restarts; returns the table."""
    query = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(stream.schema).parquet(path)


def streaming_weekly_gas_price(spark: SparkSession, lines: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    """Weekly mean gas price kept current over a stream of transaction lines; no line is too late.

    The state per bucket is the exact gas price sum and the line count.
    """
    rows = transaction_fields(lines, [TS, "gas_price"]).where(
        F.col("block_timestamp").isNotNull() & F.col("gas_price").isNotNull()
    )
    totals = rows.groupBy(month_week_key(utc_day("block_timestamp")).alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("gas_price").cast("decimal(38,0)").alias("total")
    )
    running_result(totals, result_path, checkpoint)
    result = latest_result(spark, result_path)
    return result.select(
        month_week_key_label("week").alias("month_week"),
        F.col("n").alias("transaction_count"),
        gwei_rounded_mean(F.col("total"), F.col("n")).alias("avg_gas_price_gwei"),
    )


def streaming_hourly_transaction_count(spark: SparkSession, lines: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    """Transactions per UTC hour of block time over a stream, late lines included."""
    rows = transaction_fields(lines, [TS]).where(F.col("block_timestamp").isNotNull())
    hourly = rows.groupBy((F.floor(F.col("block_timestamp") / 3600) * 3600).cast("bigint").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("transaction_count")
    )
    running_result(hourly, result_path, checkpoint)
    return latest_result(spark, result_path)


def scam_alert_index(scam_json: DataFrame) -> DataFrame:
    """Normalised scam address and the ascending ids of every report listing it."""
    return scam_addresses(parse_scam_reports(scam_json)).groupBy("address").agg(
        F.array_sort(F.collect_set("id")).alias("scam_ids")
    )


def streaming_scam_alerts(
    spark: SparkSession, lines: DataFrame, scam_json: DataFrame, sink_path: str, checkpoint: str
) -> DataFrame:
    """An alert row for every arriving transaction sent to a reported scam address.

    The scam list is small and does not grow with the ledger, so it is broadcast into a
    stream-static join; alerts go to a file sink and are written once even across restarts.
    """
    rows = transaction_fields(
        lines,
        [("hash", "raw"), ("from_address", "raw"), ("to_address", "raw"), "value", "block_timestamp"],
        keep=("src_file", "line_no"),
    ).where(F.col("value").isNotNull())
    keyed = rows.withColumn("address", normalise_address(F.col("to_address")))
    alerts = keyed.join(F.broadcast(scam_alert_index(scam_json)), "address").select(
        "src_file", "line_no", "hash", "from_address", "to_address", "value", "block_timestamp", "scam_ids"
    )
    return append_to_table(spark, alerts, sink_path, checkpoint)


def hourly_counts_with_watermark(
    spark: SparkSession, lines: DataFrame, sink_path: str, checkpoint: str, lateness: str = "3 days"
) -> DataFrame:
    """Hourly counts of block time that are final once the watermark passes the window's end.

    The watermark trails the newest block time seen by ``lateness``; lines for a window already
    final are dropped, and windows not yet final stay in state until later input arrives.
    """
    rows = transaction_fields(lines, [TS]).where(F.col("block_timestamp").isNotNull())
    timed = rows.select(F.timestamp_seconds("block_timestamp").alias("event_time"))
    windows = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .select(
            F.unix_timestamp(F.col("window.start")).alias("hour_start"),
            F.unix_timestamp(F.col("window.end")).alias("hour_end"),
            "transaction_count",
        )
    )
    return append_to_table(spark, windows, sink_path, checkpoint)


def _without_stored_lines(batch: DataFrame, batch_id: int, tables: list[str], seen_path: str) -> DataFrame:
    """The lines of ``batch`` that no earlier batch has put into one of ``tables``.

    The names of the export files in every batch are kept under ``seen_path``.  Stored lines are read only from
    earlier batches that held one of this batch's files, which is none of them as long as files arrive once.
    """
    files = batch.select("src_file").distinct()
    files.write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")
    if batch_id == 0:
        return batch
    spark = batch.sparkSession
    seen = spark.read.schema("src_file string, batch_id long").parquet(seen_path)
    now = F.broadcast(seen.where(F.col("batch_id") == batch_id).select("src_file"))
    earlier = [row.batch_id for row in seen.where(F.col("batch_id") < batch_id).join(now, "src_file", "left_semi").select("batch_id").distinct().collect()]
    for table in tables if earlier else []:
        folders = [f"{table}/batch_id={number}" for number in earlier]
        stored = spark.read.schema("src_file string, line_no long").parquet(*folders)
        batch = batch.join(stored.join(now, "src_file", "left_semi"), ["src_file", "line_no"], "left_anti")
    return batch


def _ingest_batch(table_path: str, rejects_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # readers of the table pass over folders whose names begin with an underscore
        batch = _without_stored_lines(batch, batch_id, [table_path, rejects_path], f"{table_path}/_seen_files")
        parsed = transaction_fields(
            batch, [("first=hash", "raw"), *[c for c in INCREMENTAL_COLUMNS if c not in ("src_file", "line_no")]],
            keep=("src_file", "line_no"),
        ).where(F.col("first") != "hash")
        parsed.select(*INCREMENTAL_COLUMNS).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        reject_transaction_lines(batch).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")

    return write


def incremental_transaction_ingest(
    spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str, checkpoint: str
) -> DataFrame:
    """Append typed rows of newly landed export files to the transaction table.

    The file source records which files each micro-batch took before it runs, so after a stop the
    same batch is re-run over the same files and rewrites its own ``batch_id`` folder: no line is
    lost or repeated.  A file landed again under the same name is skipped, and under another name its
    lines are found in the table.  Excluded lines go to the reject table the same way.
    """
    query = (
        lines.writeStream.foreachBatch(_ingest_batch(table_path, rejects_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_ingested(spark, table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The incrementally ingested transaction table."""
    return spark.read.parquet(table_path).select(*INCREMENTAL_COLUMNS)
