"""Receipts, fees, balances and funding on a small ledger whose results are worked out by hand."""

from decimal import Decimal

import pytest

from ledgerlens.plans import addresses, scams, volume
from ledgerlens.plans.quality import DEDUPED_COLUMNS, dedupe_transactions
from tests.fixtures import BLOCK_HEADER, lines_frame

JAN, FEB, APR = 1451606400, 1454284800, 1459468800

# Made-up transfers: a funds b, b pays back more than it has, c is a contract, t5 repeats t1's hash.
TX = [
    f"t1,0,h,1,0,a,b,100,50,2,0x,{JAN},,,",
    f"t2,0,h,1,1,b,a,130,50,2,0x,{JAN},,,",
    f"t3,0,h,2,0,a,c,10,50,3,0x,{FEB},,,",
    f"t4,0,h,3,0,b,b,7,50,1,0x,{APR},,,",
    f"t1,0,h,3,1,a,b,999,50,2,0x,{APR},,,",
    f"t6,0,h,3,2,,b,40,50,,0x,{APR},,,",
    f"t7,0,h,9,0,b,c,5,50,1,0x,{APR},,,",
]
RECEIPTS = [
    "transaction_hash,block_number,gas_used,status",
    "t1,1,20,1",
    "t2,1,10,1",
    "t3,2,30,1",
    "t3,2,40,0\r",
    "t4,3,5,",
    ",3,5,1",
    "t7,9",
]


@pytest.fixture
def transactions(spark):
    return dedupe_transactions(lines_frame(spark, TX), [*DEDUPED_COLUMNS, "transaction_index"]).checkpoint()


@pytest.fixture
def receipts(spark):
    return lines_frame(spark, RECEIPTS)


@pytest.mark.parametrize("blocks_per_part", [1, 2, 1000])
def test_first_funder_is_the_transfer_that_lifts_a_balance_above_zero(transactions, blocks_per_part):
    rows = {r.address: tuple(r)[1:] for r in addresses.address_first_funder(transactions, blocks_per_part).collect()}
    assert rows == {"b": ("a", JAN, "t1"), "a": ("b", JAN, "t2"), "c": ("a", FEB, "t3")}


def test_cohorts_follow_senders_over_the_months(spark):
    rows = [tuple(r) for r in volume.sender_cohort_retention(lines_frame(spark, TX)).orderBy("month").collect()]
    assert rows == [
        ("2016-01", "2016-01", 0, 2, 2, 1.0),
        ("2016-01", "2016-02", 1, 1, 2, 0.5),
        ("2016-01", "2016-04", 3, 2, 2, 1.0),
    ]


def test_exchange_flows_count_each_counterparty_once(spark):
    contracts = lines_frame(spark, ["c,0x60,,true,1"])
    rows = {(r.month, r.address): tuple(r)[2:] for r in addresses.exchange_flow_by_month(lines_frame(spark, TX), contracts, k=1).collect()}
    # a and b both deal with each other and with c; a comes first
    assert rows == {
        ("2016-01", "a"): (2, Decimal(130), Decimal(100)),
        ("2016-02", "a"): (2, Decimal(0), Decimal(10)),
        ("2016-04", "a"): (2, Decimal(0), Decimal(999)),
    }


def test_scam_reports_are_grouped_and_timed(spark):
    # Made-up reports: 1 and 3 meet through 2, 4 lists nothing.
    reports = spark.createDataFrame(
        [
            ('{"id": 1, "addresses": [" B "]}',),
            ('{"id": 2, "addresses": ["b", "x"]}',),
            ('{"id": 3, "addresses": ["X", "c"]}',),
            ('{"id": 4, "addresses": null}',),
        ],
        "doc string",
    )
    tx = lines_frame(spark, TX)
    campaigns = [tuple(r) for r in scams.scam_campaigns(reports, tx).orderBy("campaign_id").collect()]
    assert campaigns == [(1, [1, 2, 3], 3, 6, Decimal(100 + 10 + 7 + 999 + 40 + 5)), (4, [4], 0, 0, Decimal(0))]
    filings = spark.createDataFrame(
        [
            (f'{{"scam_id": 2, "reported_at": {FEB}}}',),
            (f'{{"scam_id": 1, "reported_at": {JAN + 86400}}}',),
            ('{"scam_id": 3, "reported_at": null}',),
            ('{"scam_id": 9, "reported_at": 1}',),
        ],
        "doc string",
    )
    lags = {r.address: tuple(r)[1:] for r in scams.scam_report_lag(reports, filings, tx).collect()}
    assert lags == {"b": (JAN, JAN + 86400, 1), "x": (None, FEB, None), "c": (FEB, None, None)}
