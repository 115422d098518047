"""Streams whose result must not depend on when lines arrive, against plain loops over made-up lines."""

import random

import pytest

from ledgerlens.streaming.blocks import transactions_with_blocks
from ledgerlens.streaming.silence import dormant_address_alerts
from ledgerlens.streaming.sources import stream_landing
from tests.fixtures import BLOCK_HEADER, TX_HEADER

LINES = "src_file string, line_no bigint, line string"


def offer(spark, rows, folder):
    """The rows arrive as new files, several for one batch each."""
    spark.createDataFrame(rows, LINES).repartition(2).write.mode("append").parquet(str(folder))


def block(name, miner, size="7"):
    return f"1,{name},p,n,u,l,t,s,r,{miner},1,1,{size},0x,1,5,1441065599,3,"


def transaction(name, block_name, at=5, sender="a", recipient="b"):
    return f"{name},0,{block_name},1,0,{sender},{recipient},1,1,1,0x,{at},,,"


def test_transactions_and_blocks_meet_in_any_order_across_restarts(spark, tmp_path):
    transactions = [[("t/1", 1, TX_HEADER), ("t/1", 2, transaction("t1", "early")), ("t/1", 3, transaction("t2", "late"))],
                    [("t/2", 1, transaction("t3", "")), ("t/2", 2, transaction("t1", "early")), ("t/2", 3, transaction("t4", "missing"))],
                    [("t/3", 1, transaction("t5", "late"))]]
    # the last wave brings a block again, from an earlier file and with another miner
    blocks = [[("b/2", 1, BLOCK_HEADER), ("b/2", 2, block("early", "m1"))], [("b/3", 1, block("late", "m2", "big")), ("b/3", 2, block("", "m3"))], [("b/1", 9, block("early", "m4")), ("b/4", 1, block("late", "m5"))]]
    seen = []
    for arriving, their_blocks in zip(transactions, blocks):
        offer(spark, arriving, tmp_path / "tx")
        offer(spark, their_blocks, tmp_path / "blocks")
        result = transactions_with_blocks(
            spark, stream_landing(spark, f"{tmp_path}/tx"), stream_landing(spark, f"{tmp_path}/blocks"), f"{tmp_path}/out", f"{tmp_path}/state"
        )
        seen.append({(r.src_file, r.line_no): (r.hash, r.miner, r.block_size) for r in result.collect()})
        assert result.count() == len(seen[-1])
    assert seen[0] == {("t/1", 2): ("t1", "m1", 7), ("t/1", 3): ("t2", None, None)}
    assert seen[1][("t/1", 3)] == ("t2", "m2", None)
    assert seen[2] == {
        ("t/1", 2): ("t1", "m4", 7), ("t/1", 3): ("t2", "m2", None), ("t/2", 1): ("t3", None, None), ("t/2", 2): ("t1", "m4", 7),
        ("t/2", 3): ("t4", None, None), ("t/3", 1): ("t5", "m2", None),
    }


def expected_alerts(rows, silence):
    alerts = set()
    for address in {r[2] for r in rows} - {""}:
        sent = sorted({r[1] for r in rows if r[2] == address})
        for at in sent:
            before = [t for t in sent if t < at][-1:] or sorted(r[1] for r in rows if r[3] == address and r[1] < at)[:1]
            if before and at - before[0] >= silence:
                alerts.add((address, at, before[0], min(r[0] for r in rows if r[1] == at and r[2] == address)))
    return alerts


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_are_corrected_by_late_lines(spark, tmp_path, seed):
    chance = random.Random(seed)
    addresses = ["", *"abcdefgh"]
    rows = [(f"t{i:03}", chance.randrange(0, 2000, 10), chance.choice(addresses), chance.choice(addresses)) for i in range(90)]
    waves = [rows[:30], rows[30:60], rows[60:] + rows[:5]]
    counts = []
    for number, wave in enumerate(waves):
        offer(spark, [(f"f{number}", i, transaction(h, "x", at, a, b)) for i, (h, at, a, b) in enumerate(wave)], tmp_path / "tx")
        alerts = dormant_address_alerts(spark, stream_landing(spark, f"{tmp_path}/tx"), f"{tmp_path}/out", f"{tmp_path}/state", 200)
        so_far = [row for earlier in waves[: number + 1] for row in earlier]
        got = [tuple(r) for r in alerts.select("address", "woke_at", "silent_since", "hash").collect()]
        assert len(got) == len(set(got)) and set(got) == expected_alerts(so_far, 200)
        counts.append(set(got))
    assert counts[0] - counts[1], "late lines withdraw or change some alerts"
