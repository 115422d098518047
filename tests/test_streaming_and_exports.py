"""Streams reach the batch result; saved layouts round-trip; merges are repeatable."""

import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlens.plans.upserts import merge_monthly_batch, monthly_stats
from ledgerlens.plans.volume import monthly_value_totals
from ledgerlens.sources.lines import read_table
from ledgerlens.streaming import jobs as streaming
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.fixtures import TX_LINES, lines_frame


def scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


def test_monthly_merge_is_repeatable(spark):
    lines = read_table(spark, data_dir("sf0.01"), "tx_lines")
    names = [r[0] for r in lines.select("src_file").distinct().orderBy("src_file").collect()]
    store = os.path.join(scratch(), "store")
    first, second = names[: len(names) // 2], names[len(names) // 2 :]
    merge_monthly_batch(lines.where(F.col("src_file").isin(first)), store)
    merge_monthly_batch(lines.where(F.col("src_file").isin(second)), store)
    merge_monthly_batch(lines.where(F.col("src_file").isin(second)), store)
    got = [(r.month, r.transaction_count, r.total_value_wei) for r in monthly_stats(spark, store).collect()]
    expected = monthly_value_totals(lines).select(
        F.format_string("%04d-%02d", (F.col("month") / 100).cast("int"), F.col("month") % 100), "transaction_count", "total_value_wei"
    )
    assert_same_rows(got, [tuple(r) for r in expected.collect()])
    assert all(isinstance(t, Decimal) for _, _, t in got)


def test_contract_upserts_file_by_file_equal_one_batch(spark):
    from ledgerlens.plans.quality import merge_contracts_dimension, stored_contract_dimension, upsert_contract_files

    lines = read_table(spark, data_dir("odd"), "contract_lines")
    names = [r[0] for r in lines.select("src_file").distinct().orderBy("src_file").collect()]
    store = os.path.join(scratch(), "contracts")
    for name in names:
        upsert_contract_files(lines.where(F.col("src_file") == name), store)
    upsert_contract_files(lines.where(F.col("src_file") == names[0]), store)
    got = [tuple(r) for r in stored_contract_dimension(spark, store).collect()]
    expected = [tuple(r) for r in merge_contracts_dimension(lines).collect()]
    assert_same_rows(got, expected)


def test_generic_json_and_delimited_sinks_round_trip(spark):
    from ledgerlens.sinks.files import export_delimited, export_json

    # Made-up report rows with a 26-digit total, a double, a NULL and a non-ASCII name.
    df = spark.createDataFrame(
        [("0xa", Decimal("90000000000000000000000002"), 2.5, None, "café"), ("0xb", Decimal(7), 21000.0, True, "x")],
        "address string, total decimal(38,0), mean double, flag boolean, name string",
    )
    out = scratch()
    path = export_json(df, os.path.join(out, "json"), [F.col("address")], positional=True)
    text = spark.read.text(path).first().value
    assert text == '[["0xa", 90000000000000000000000002, 2.5, null, "caf\\u00e9"], ["0xb", 7, 21000.0, true, "x"]]'
    assert json.loads(text)[0][1] == 90000000000000000000000002
    lines_path = export_delimited(df.select("address", "total", "mean"), os.path.join(out, "csv"), [F.col("address")], header=True)
    assert [r.value for r in spark.read.text(lines_path).collect()] == ["address,total,mean", "0xa,90000000000000000000000002,2.5", "0xb,7,21000.0"]
    plain = export_json(df, os.path.join(out, "plain"))
    assert spark.read.schema(df.schema).json(plain).count() == 2


def test_a_streaming_job_continues_from_its_state_folder(spark):
    from ledgerlens import jobs

    root, state = scratch(), scratch()
    table = f"{root}/tx_lines.parquet"
    lines_frame(spark, TX_LINES, "a").write.parquet(table)
    before = {r.hour_start: r.transaction_count for r in jobs.streaming_hourly_transaction_count(spark, root, state).collect()}
    again = {r.hour_start: r.transaction_count for r in jobs.streaming_hourly_transaction_count(spark, root, state).collect()}
    assert again == before
    lines_frame(spark, TX_LINES, "b").write.mode("append").parquet(table)
    after = {r.hour_start: r.transaction_count for r in jobs.streaming_hourly_transaction_count(spark, root, state).collect()}
    assert after == {hour: 2 * n for hour, n in before.items()}


def test_lines_offered_again_under_another_file_name_are_ingested_once(spark):
    from ledgerlens.streaming.sources import stream_landing

    folder = scratch()
    landing, table, rejects, state = (f"{folder}/{name}" for name in ("landing", "table", "rejects", "state"))
    for lines, name in [(TX_LINES[:6], "a"), (TX_LINES, "a"), (TX_LINES, "b")]:
        lines_frame(spark, lines, name).coalesce(1).write.mode("append").parquet(landing)
        rows = streaming.incremental_transaction_ingest(spark, stream_landing(spark, landing), table, rejects, state)
    usable = [i + 1 for i, line in enumerate(TX_LINES) if i and len(line.split(",")) == 15]
    assert sorted((r.src_file, r.line_no) for r in rows.collect()) == [(f, n) for f in ("a", "b") for n in usable]
    excluded = spark.read.parquet(rejects)
    assert excluded.count() == excluded.select("src_file", "line_no").distinct().count()
