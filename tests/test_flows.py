"""Running values, as-of joins and the reports that follow Wei, against plain loops over made-up rows."""

import random
from collections import defaultdict

import pyarrow.parquet as pq

from ledgerlens.operators.timelines import as_of_join, running
from ledgerlens.plans.quality import dedupe_transactions
from ledgerlens.sinks.files import write_sorted_by
from tests.fixtures import lines_frame


def test_running_values_carry_over_ranges_of_a_busy_key(spark):
    chance = random.Random(1)
    # nearly all rows have one key, so it fills several ranges
    rows = [(chance.choice(["a", "busy", "busy", "busy", "busy", "busy", "z", None]), i, chance.choice([None, *range(-5, 9)])) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, at int, value long").repartition(5)
    got = running(df, "key", ["at"], {"total": ("sum", "value"), "most": ("max", "value"), "latest": ("last", "value")})
    seen, expected = defaultdict(list), {}
    for key, at, value in rows:
        seen[key] += [value] if value is not None else []
        expected[at] = (sum(seen[key]), max(seen[key]), seen[key][-1]) if seen[key] else (None, None, None)
    assert {r.at: (r.total, r.most, r.latest) for r in got.collect()} == expected
    assert got.where("key = 'busy'").count() == sum(k == "busy" for k, *_ in rows)
    assert running(df.limit(0), "key", ["at"], {"total": ("sum", "value")}).count() == 0


def test_as_of_join_takes_the_latest_row_that_is_not_after(spark):
    chance = random.Random(2)
    right = [(chance.choice("aab"), chance.randrange(300), i) for i in range(400)] + [("a", None, -1), (None, 5, -2)]
    left = [(chance.choice(["a", "a", "b", "missing"]), chance.randrange(-20, 320), i) for i in range(500)] + [("a", None, 900), (None, 7, 901)]
    found = as_of_join(
        spark.createDataFrame(left, "key string, at int, ask int"), spark.createDataFrame(right, "key string, at int, row int").repartition(3), "key", ["at"], "found"
    )
    expected = {}
    for key, at, ask in left:
        earlier = [(t, row) for k, t, row in right if None not in (key, at, t) and k == key and t <= at]
        expected[ask] = max(earlier, default=None)
    assert {r.ask: r.found and (r.found.at, r.found.row) for r in found.collect()} == expected


def ledger(seed, count=700):
    """Transfers among few addresses, one of them busy, with failed and repeated ones."""
    chance = random.Random(seed)
    rows, time = [], 1_500_000_000
    for i in range(count):
        time += chance.choice([0, 0, 1, 60, 1800, 3600])
        sender, recipient = chance.choice(["hub", "hub", "a", "b", "c", ""]), chance.choice(["hub", "hub", "a", "b", "d", ""])
        rows.append((f"t{i:04}", i // 5, i % 5, sender, recipient, chance.choice([0, 1, 5, 40, 10**20]), time, chance.choice([1, 1, 1, 0, None])))
    return rows


def frames(spark, rows):
    lines = [f"{h},0,h,{block},{index},{a},{b},{value},50,1,0x,{time},,," for h, block, index, a, b, value, time, _ in rows]
    receipts = [f"{h},{block},0,{'' if status is None else status}" for h, block, *_, status in rows]
    columns = ["block_number", "transaction_index", "block_timestamp", "from_address", "to_address", "value", "gas_price"]
    tx = dedupe_transactions(lines_frame(spark, lines + lines[:50]), columns).select("hash", *columns)
    return tx, lines_frame(spark, receipts)


def moved(rows):
    return [r for r in rows if r[5] > 0 and r[3] != r[4] and r[7] != 0]


def test_a_lookup_by_key_reads_few_row_groups(spark, tmp_path):
    entries = spark.range(200_000).selectExpr("sha2(string(if(id % 10 = 0, 0, id % 5000)), 256) AS address", "id AS block_number", "repeat('x', 20) AS hash")
    path = write_sorted_by(entries, f"{tmp_path}/entries", "address", "block_number", row_group_bytes=2**18)
    wanted = entries.where("block_number = 1234").first().address
    groups = [f.metadata.row_group(i) for f in map(pq.ParquetFile, tmp_path.glob("entries/*.parquet")) for i in range(f.metadata.num_row_groups)]
    statistics = [g.column(0).statistics for g in groups]
    held = [s.min <= wanted <= s.max for s in statistics]
    assert len(groups) >= 8 and sum(held) <= 2
    assert spark.read.parquet(path).where(f"address = '{wanted}'").count() == 40
