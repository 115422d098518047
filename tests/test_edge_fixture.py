"""The original reports on the hand-built fixture, against results worked out by hand."""

from decimal import Decimal

import pytest

from ledgerlens.plans import contracts, miners, quality, volume
from tests.fixtures import BLOCK_LINES, CONTRACT_LINES, TX_LINES, lines_frame


@pytest.fixture(scope="module")
def tx(spark):
    return lines_frame(spark, TX_LINES)


@pytest.fixture(scope="module")
def contract_lines(spark):
    return lines_frame(spark, CONTRACT_LINES, "fixture/contracts.csv")


@pytest.fixture(scope="module")
def blocks(spark):
    return lines_frame(spark, BLOCK_LINES, "fixture/blocks.csv")


def test_monthly_count(tx):
    rows = {r.month: r.transaction_count for r in volume.monthly_transaction_count(tx).collect()}
    assert rows == {"2015-08": 3, "2015-09": 2, "2016-01": 2, "2018-12": 2}


def test_monthly_average_value_keeps_zero_values(tx):
    rows = {r.month: r.avg_value_wei for r in volume.monthly_average_value(tx).collect()}
    assert rows["2015-08"] == pytest.approx(3e25, rel=1e-15)
    assert rows["2015-09"] == pytest.approx(1e18, rel=1e-15)
    assert rows["2016-01"] == 0.0
    assert rows["2018-12"] == 8.0


def test_top_contracts_are_exact_beyond_64_bits(tx, contract_lines):
    rows = [tuple(r) for r in contracts.top_contracts_by_value(tx, contract_lines).collect()]
    assert rows == [
        ("0xa", Decimal("90000000000000000000000002"), 90000000),
        ("0xb", Decimal("1999999999999999999"), 1),
        ("0xc", Decimal(7), 0),
        ("0xd", Decimal(7), 0),
    ]


def test_top_miners_by_bytes(blocks):
    rows = [tuple(r) for r in miners.top_miners_by_size(blocks).collect()]
    assert rows == [("0x21", 4000000000), ("0x22", 700), ("0x23", 700)]


def test_rejects_and_typed_rows_cover_every_line(tx):
    rejected = {r.line_no: r.reason for r in quality.reject_transaction_lines(tx).collect()}
    assert rejected == {1: "header", 8: "bad_value", 9: "bad_gas_price", 11: "bad_timestamp", 12: "width", 13: "width"}
    typed = quality.ingest_transactions(tx).count()
    header_or_width = sum(1 for r in rejected.values() if r in ("header", "width"))
    assert typed + header_or_width == len(TX_LINES)


def test_contract_lines_keep_quoted_selector_lists(contract_lines):
    rows = {r.line_no: r for r in quality.ingest_contracts(contract_lines).collect()}
    assert rows[2].function_sighashes == ["0x01", "0x02"]
    assert rows[2].is_erc20 is True
    assert rows[3].function_sighashes == []
    assert 7 not in rows
    rejected = {r.line_no: r.reason for r in quality.reject_contract_lines(contract_lines).collect()}
    assert rejected == {1: "header", 7: "width"}


def test_plain_contract_join_lists_a_duplicated_contract_twice(tx, contract_lines):
    rows = [r.address for r in contracts.top_contracts_by_value(tx, contract_lines, dedupe_contracts=False).collect()]
    assert rows == ["0xa", "0xb", "0xb", "0xc", "0xd"]


def test_a_report_job_writes_its_saved_file(spark, tx, tmp_path):
    import json

    from ledgerlens import jobs

    tx.write.parquet(f"{tmp_path}/tx_lines.parquet")
    spark.conf.set("ledgerlens.output.dir", f"{tmp_path}/reports")
    try:
        rows = [list(r) for r in jobs.monthly_transaction_count(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.unset("ledgerlens.output.dir")
    [folder] = [p for p in (tmp_path / "reports").iterdir() if "_rows_" not in p.name]
    assert json.loads(spark.read.text(str(folder)).first().value) == rows


def test_missing_lines_are_rejected_for_width(spark):
    rows = [("f", 1, TX_LINES[0]), ("f", 2, None), ("f", 3, TX_LINES[2])]
    tx = spark.createDataFrame(rows, "src_file string, line_no bigint, line string")
    rejected = {r.line_no: (r.reason, r.line) for r in quality.reject_transaction_lines(tx).collect()}
    assert rejected == {1: ("header", TX_LINES[0]), 2: ("width", None)}
    assert quality.ingest_transactions(tx).count() == 1
    contract_rows = [("c", 1, None), ("c", 2, CONTRACT_LINES[1])]
    contract_df = spark.createDataFrame(contract_rows, "src_file string, line_no bigint, line string")
    assert {r.line_no: r.reason for r in quality.reject_contract_lines(contract_df).collect()} == {1: "width"}


def test_contract_width_minimum_is_a_parameter(contract_lines):
    from ledgerlens.sources.contracts import contract_addresses

    assert {r.address for r in contract_addresses(contract_lines).collect()} == {"0xa", "0xb", "0xc", "0xd", "0x9"}
    assert "0xf" in {r.address for r in contract_addresses(contract_lines, min_width=4).collect()}


def block_line(number, timestamp, miner="0x21", count="0"):
    return f"{number},h,p,n,u,l,t,s,r,{miner},1,1,700,0x,10,5,{timestamp},{count},"


def test_block_intervals_take_the_first_line_and_allow_negative_gaps(spark):
    # Made-up blocks: number 20 appears twice (the earlier file wins), 30 is older than 20.
    rows = [
        ("b/export_date=2016-01-05/file-000-00001.csv", 1, block_line(10, 1451606400)),
        ("b/export_date=2016-01-05/file-000-00001.csv", 2, block_line(20, 1451606500)),
        ("b/export_date=2016-01-09/file-000-00002.csv", 1, block_line(20, 1451606900)),
        ("b/export_date=2016-01-09/file-000-00002.csv", 2, block_line(30, 1451606450)),
        ("b/export_date=2016-01-09/file-000-00002.csv", 3, block_line("x", 1451606460)),
    ]
    blocks = spark.createDataFrame(rows, "src_file string, line_no bigint, line string")
    got = [tuple(r) for r in miners.average_block_interval_by_month(blocks).collect()]
    assert got == [("2016-01", 2, (100 - 50) / 2)]


def test_declared_and_found_transaction_counts(spark):
    blocks = spark.createDataFrame(
        [("b", 1, block_line(1, 1441065599, count="3")), ("b", 2, block_line(2, 1441065600, count="x")), ("b", 3, block_line(4, 1546214400, count="1"))],
        "src_file string, line_no bigint, line string",
    )
    tx = lines_frame(spark, TX_LINES + [TX_LINES[1]])
    got = {r.number: (r.declared_count, r.found_count, r.matches) for r in quality.block_transaction_count_check(blocks, tx).collect()}
    assert got == {1: (3, 3, True), 2: (None, 2, None), 4: (1, 3, False)}
