"""Reports whose results are worked out by hand from a few lines with padded, upper-case and shared addresses."""

import json
from decimal import Decimal

import pytest

from ledgerlens.plans import addresses, contracts, miners, quality, scams, volume
from tests.fixtures import BLOCK_LINES, TX_LINES, lines_frame

JAN, FEB = 1451606400, 1454284800

# Made-up scam reports: 1 and 2 are the same site and addresses, 3 shares an address, 4 lists none.
REPORTS = [
    {"id": 1, "category": "Phishing", "url": " HTTPS://X.example ", "addresses": [" 0xS1 ", "0xs2"], "status": "Active "},
    {"id": 2, "category": "Phishing", "url": "https://x.example", "addresses": ["0xS2", "0XS1", "0xs1"], "status": "active"},
    {"id": 3, "category": "Scamming", "addresses": ["0xs2", "  "]},
    {"id": 4, "addresses": None, "status": " OFFLINE"},
]


def transfer(number, sender, recipient, value, time):
    return f"t{number},0,h,1,{number},{sender},{recipient},{value},21000,1,0x,{time},,,"


TRANSFERS = [
    transfer(1, "a", " 0xS1", 100, JAN),
    transfer(2, "A", "0xs1", 50, FEB),
    transfer(3, "b", "0xS2", 0, FEB),
    transfer(4, "b", "0xs2", 7, "abc"),
    transfer(5, "0xS1", "a", 30, FEB),
    transfer(6, "0xs2", "0xs1", 20, FEB),
    transfer(7, " 0xs1", "A", 5, JAN),
    transfer(8, "0xs1", "", 9, JAN),
    transfer(9, "b", "0xs2", "1.5", JAN),
]


@pytest.fixture
def tx(spark):
    return lines_frame(spark, TRANSFERS)


@pytest.fixture
def reports(spark):
    return spark.createDataFrame([(json.dumps(r),) for r in REPORTS], "doc string")


def rows(report):
    return {tuple(r) for r in report.collect()}


def test_scam_inflow_by_report(tx, reports):
    assert rows(scams.scam_inflow_by_report(tx, reports)) == {
        (1, "Phishing", 5, Decimal(177), 4),
        (2, "Phishing", 5, Decimal(177), 4),
        (3, "Scamming", 2, Decimal(7), 1),
        (4, None, 0, Decimal(0), 0),
    }


def test_scam_category_monthly_value(tx, reports):
    assert rows(scams.scam_category_monthly_value(tx, reports)) == {
        ("2016-01", "Phishing", 1, Decimal(100)),
        ("2016-02", "Phishing", 3, Decimal(70)),
        ("2016-02", "Scamming", 1, Decimal(0)),
    }


def test_scam_victim_counts(tx, reports):
    assert rows(scams.scam_victim_counts(tx, reports)) == {("Phishing", 3, Decimal(177)), ("Scamming", 1, Decimal(7))}


def test_scam_status_summary(reports):
    assert rows(scams.scam_status_summary(reports)) == {("active", 2, 2), ("unknown", 1, 1), ("offline", 1, 0)}


def test_duplicate_scam_reports(reports):
    assert [tuple(r) for r in scams.duplicate_scam_reports(reports).collect()] == [(1, [1, 2], 2, "https://x.example", 2)]


def test_scam_address_index(tx, reports):
    assert [tuple(r) for r in scams.scam_address_index(tx, reports).orderBy("address").collect()] == [
        ("0xs1", [1, 2], ["Phishing"], 3, Decimal(170)),
        ("0xs2", [1, 2, 3], ["Phishing", "Scamming"], 2, Decimal(7)),
    ]


def test_scam_cash_out_destinations(tx, reports):
    assert rows(scams.scam_cash_out_destinations(tx, reports)) == {("a", 2, Decimal(35), 1, False), ("0xs1", 1, Decimal(20), 1, True)}


def test_scam_activity_window(tx, reports):
    assert rows(scams.scam_activity_window(tx, reports)) == {
        (1, "Phishing", JAN, FEB, 31),
        (2, "Phishing", JAN, FEB, 31),
        (3, "Scamming", FEB, FEB, 0),
        (4, None, None, None, None),
    }


def test_miner_shares_and_concentration(spark):
    blocks = lines_frame(spark, BLOCK_LINES)
    assert rows(miners.miner_monthly_share(blocks)) == {
        ("2015-08", "0x21", 1, 1.0),
        ("2015-09", "0x21", 1, 1.0),
        ("2016-01", "0x23", 1, 1.0),
        ("2018-12", "0x22", 1, 0.5),
        ("2018-12", "0x24", 1, 0.5),
    }
    assert ("2018-12", 2, 2, 0.5, 0.5) in rows(miners.miner_concentration_by_month(blocks))


def test_fee_ceiling_by_month(spark):
    found = {r.month: (r.transaction_count, int(r.fee_ceiling_wei)) for r in volume.fee_ceiling_by_month(lines_frame(spark, TX_LINES)).collect()}
    assert found == {
        "2015-08": (3, 425 * 10**12),
        "2015-09": (2, 174 * 10**12),
        "2016-01": (2, 921 * 10**12),
        "2018-12": (1, 21 * 10**12),
    }


def test_export_file_quality(spark):
    later = [TX_LINES[1], TX_LINES[7], TX_LINES[1].replace("t01", "t13"), TX_LINES[1].replace("t01", "t13")]
    lines = lines_frame(spark, TX_LINES, "a").union(lines_frame(spark, later, "b"))
    assert rows(quality.export_file_quality(lines)) == {("a", 13, 1, 2, 3, 7, 0), ("b", 4, 0, 0, 1, 3, 2)}


def test_orphan_transactions(spark):
    # block 6 is only on a line that is one piece short
    extra = ["t20,0,h,6,0,a,b,1,1,1,0x,1,,,", "t21,0,h,x,0,a,b,1,1,1,0x,1,,,"]
    orphans = quality.orphan_transactions(lines_frame(spark, TX_LINES + extra, "a"), lines_frame(spark, BLOCK_LINES))
    assert rows(orphans) == {("a", len(TX_LINES) + 1, "t20", 6)}


def test_address_activity_profile(spark):
    lines = lines_frame(spark, [transfer(1, "a", "b", 10, JAN), transfer(2, "b", "b", 5, FEB)])
    profile = addresses.address_activity_profile(lines, lines_frame(spark, ["b,0x60,,false,1"]))
    assert rows(profile) == {
        ("a", JAN, JAN, 1, Decimal(10), 0, Decimal(0), False),
        ("b", JAN, FEB, 1, Decimal(5), 2, Decimal(15), True),
    }


def test_contract_selector_index(spark):
    first = ['0xa,0x60,"0x01, 0x01,0x02",true,1', '0xb,0x60,"0x01,",false,1', "0xc,0x60, 0x01,true,1"]
    lines = lines_frame(spark, first, "a").union(lines_frame(spark, ['0xa,0x60,"0x02",false,1'], "b"))
    assert rows(contracts.contract_selector_index(lines)) == {("0x01", 2, 1), ("0x02", 1, 0)}


def test_an_empty_code_is_shared_like_any_other(spark):
    lines = lines_frame(spark, ['0xa,,"0x1,0x2",true,1', '0xb,,"0x1,0x2",true,1', "0xc,0x60,0x1,true,1"])
    rows = [(r.bytecode_length, r.contract_count, r.first_address) for r in contracts.duplicate_bytecode_groups(lines).collect()]
    assert rows == [(0, 2, "0xa")]
