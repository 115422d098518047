"""Laws the reports obey on the shared tables."""

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import quality, volume
from ledgerlens.sources.lines import read_table, transaction_fields
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_typed_rows_plus_header_and_width_rejects_are_all_lines(spark, scale):
    root = data_dir(scale)
    for table, ingest, reject in [
        ("tx_lines", quality.ingest_transactions, quality.reject_transaction_lines),
        ("block_lines", quality.ingest_blocks, quality.reject_block_lines),
    ]:
        lines = read_table(spark, root, table)
        rejected = reject(lines).where(F.col("reason").isin("header", "width")).count()
        assert ingest(lines).count() + rejected == lines.count()
    contracts = read_table(spark, root, "contract_lines")
    assert quality.ingest_contracts(contracts).count() + quality.reject_contract_lines(contracts).count() == contracts.count()


def test_monthly_counts_add_up_to_counted_lines(spark):
    lines = read_table(spark, data_dir("sf0.01"), "tx_lines")
    total = volume.monthly_transaction_count(lines).agg(F.sum("transaction_count")).first()[0]
    counted = transaction_fields(lines, [("block_timestamp", "timestamp")]).where(F.col("block_timestamp").isNotNull()).count()
    assert total == counted


def test_reports_ignore_session_time_zone_and_partitioning(spark):
    root = data_dir("sf0.01")
    before = [tuple(r) for r in jobs.weekly_gas_by_recipient_type(spark, root).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = [tuple(r) for r in jobs.weekly_gas_by_recipient_type(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert_same_rows(after, before, ordered=True)


def test_dedupe_copies_add_up(spark):
    lines = read_table(spark, data_dir("odd"), "tx_lines")
    deduped = quality.dedupe_transactions(lines)
    parsed = quality.ingest_transactions(lines).where(F.col("hash").isNotNull()).count()
    assert deduped.agg(F.sum("copies")).first()[0] == parsed
    assert deduped.select("hash").distinct().count() == deduped.count()


def test_miner_ranking_top_ten_equals_ranked_top_miners(spark):
    root = data_dir("sf0.01")
    full = jobs.miner_size_ranking(spark, root).where("rank <= 10").select("rank", "miner", "total_size")
    assert_same_rows([tuple(r) for r in full.collect()], [tuple(r) for r in jobs.ranked_top_miners(spark, root).collect()])


def test_heavy_hitters_are_complete(spark):
    root = data_dir("sf0.01")
    got = {r.to_address: r.estimated_count for r in jobs.approx_top_recipients(spark, root).collect()}
    rows = transaction_fields(read_table(spark, root, "tx_lines"), [("first=hash", "raw"), "to_address"]).where(
        (F.col("first") != "hash") & F.col("to_address").isNotNull()
    )
    n = rows.count()
    exact = {r.to_address: r["count"] for r in rows.groupBy("to_address").count().collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} == set(got)


def test_block_count_report_from_typed_blocks(spark):
    from ledgerlens.plans import miners

    blocks = read_table(spark, data_dir("odd"), "block_lines")
    assert_same_rows(
        [tuple(r) for r in miners.top_miners_by_block_count(quality.ingest_blocks(blocks)).collect()],
        [tuple(r) for r in miners.top_miners_by_block_count(blocks).collect()],
        ordered=True,
    )


@pytest.mark.parametrize(
    "table, checked, typed, rejected",
    [
        ("tx_lines", quality.checked_transactions, quality.ingest_transactions, quality.reject_transaction_lines),
        ("block_lines", quality.checked_blocks, quality.ingest_blocks, quality.reject_block_lines),
    ],
)
def test_one_pass_gives_typed_rows_and_rejected_lines(spark, table, checked, typed, rejected):
    lines = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    rows = checked(lines).cache()
    for got, expected in [(rows.where("typed").drop("typed", "reason", "line"), typed(lines)), (rows.where("reason IS NOT NULL"), rejected(lines))]:
        got = got.select(*expected.columns)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty() and not got.isEmpty()
    rows.unpersist()
