"""Daily summaries, differences between exports, gaps between blocks and call data, on made-up lines."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from ledgerlens.operators.differences import copy_differences
from ledgerlens.plans.calls import decoded_contract_calls
from ledgerlens.plans.quality import block_export_gaps, export_restatements
from ledgerlens.plans.summaries import daily_senders, senders_in_periods
from tests.fixtures import lines_frame


def test_any_period_is_answered_from_daily_summaries_within_the_error(spark, tmp_path):
    # 60,000 transactions over 100 days; later days bring new senders
    made = spark.range(60_000).selectExpr("id % 100 AS day", "(id * 7919) % (20000 + 100 * (id % 100)) AS sender")
    lines = made.selectExpr("'f' AS src_file", "0L AS line_no", "concat('t,0,h,1,0,s', sender, ',r,1,1,1,0x,', day * 86400 + 5, ',,,') AS line")
    daily_senders(lines.unionByName(lines.limit(500))).write.parquet(f"{tmp_path}/days")
    first = date(1970, 1, 1)
    periods = [(first + timedelta(a), first + timedelta(b)) for a, b in [(0, 99), (50, 99), (30, 30), (60, 79), (500, 510)]]
    rows = [(r.day, r.sender) for r in made.collect()]
    got = {(r.first_day, r.last_day): r for r in senders_in_periods(spark.read.parquet(f"{tmp_path}/days"), [*periods, periods[0]]).collect()}
    assert set(got) == set(periods)
    for begin, end in periods:
        a, b = (begin - first).days, (end - first).days
        now, before = {s for d, s in rows if a <= d <= b}, {s for d, s in rows if 2 * a - b - 1 <= d < a}
        assert abs(got[begin, end].distinct_senders - len(now)) <= 0.05 * len(now)
        assert abs(got[begin, end].returning_senders - len(now & before)) <= 0.05 * len(now | before)
    with pytest.raises(ValueError):
        senders_in_periods(spark.read.parquet(f"{tmp_path}/days"), [(first + timedelta(1), first)])


def test_differences_equal_counting_all_copies(spark):
    chance = random.Random(5)
    old = [(chance.choice(["f", "g", None]), chance.choice([None, "", *map(str, range(40))])) for _ in range(500)]
    new = [(group, chance.choice([value, value, value, "x"])) for group, value in old if chance.random() < 0.9] + [("h", "1"), ("h", "1")]
    shape = "name string, value string"
    got = copy_differences(spark.createDataFrame(old, shape), spark.createDataFrame(new, shape), "name", "value", parts=8)
    before, after = Counter(old), Counter(new)
    expected = {(*k, before[k], after[k]) for k in before | after if before[k] != after[k]}
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)


def test_a_new_order_of_lines_is_no_restatement(spark):
    lines = [f"t{i % 30},x" for i in range(50)]
    old, turned = lines_frame(spark, lines), lines_frame(spark, lines[::-1])
    assert export_restatements(old, turned).count() == 0
    changed = export_restatements(old, lines_frame(spark, ["t0,y", *lines[1:]]))
    assert sorted((r.line, r.hash, r.change, r.old_copies, r.new_copies) for r in changed.collect()) == [("t0,x", "t0", "removed", 2, 1), ("t0,y", "t0", "added", 0, 1)]


def test_gaps_are_blocks_without_a_held_parent(spark):
    def block(number, name, parent):
        return f"{number},{name},{parent},n,u,l,t,s,r,m,1,1,7,0x,1,5,1441065599,3,"

    rows = [block(1, "a", "0x000"), block(5, "b", "a"), block(9, "c", "lost"), block("", "d", "lost too"), block(12, "e", ""), block(9, "c", "a")]
    gaps = {tuple(r) for r in block_export_gaps(lines_frame(spark, rows)).collect()}
    assert gaps == {("c", 9, "lost", 5), ("d", None, "lost too", None)}


def test_arguments_of_calls(spark):
    words = ["0" * 24 + "AB" * 20, f"{10**38 - 1:064x}", f"{10**38:064x}", "f" * 64]
    calls = [("t1", "0xc", "0xA9059CBB" + "".join(words) + "12"), ("t2", "0xc", "0xa9059cbb" + "0" * 63), ("t3", None, "0xa9059cbb" + "0" * 64), ("t4", "0xc", "0xa9059cbb" + "g" * 64), ("t5", "0xc", None)]
    got = decoded_contract_calls(spark.createDataFrame(calls, "hash string, to_address string, input string")).orderBy("position").collect()
    assert [(r.hash, r.position, r.selector, r.argument) for r in got] == [("t1", i + 1, "0xa9059cbb", w.lower()) for i, w in enumerate(words)]
    assert [r.as_number and int(r.as_number) for r in got] == [None, 10**38 - 1, None, None]
    # 10^38 - 1 fills 32 digits, so its first 24 are zeros as well
    assert [r.as_address for r in got] == ["0x" + "ab" * 20, "0x" + words[1][24:], "0x" + words[2][24:], None]
