"""Hard negatives against scoring every pair of rows.  All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, negatives

SCHEMA = "vec_id long, label int, vector array<long>, squad string, block int"


def plain(rows, is_anchor):
    out = []
    for a, label, x in (r for r in rows if is_anchor(r[0])):
        scored = sorted((-int(np.dot(np.array(x, object), np.array(y, object))), i, m) for i, m, y in rows if i != a)
        near = [(i, -s) for s, i, m in scored if m == label][:5]
        for i, p in near:
            kept = [(j, -s) for s, j, m in scored if m != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(a, i, rank, j, p, s) for rank, (j, s) in enumerate(kept, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [3, 200, 2**29])
def test_negatives_equal_scoring_all_pairs(spark, scale):
    chance = np.random.default_rng(scale)
    centres = chance.normal(size=(4, 6))
    rows = [(i, int(m), [int(v) for v in np.floor(scale * (centres[m] + chance.normal(size=6) / 2))]) for i, m in enumerate(chance.integers(0, 4, 400))]
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(60)] + [(2000, 1, [0] * 6), (2010, 9, [scale] * 6)]
    odd = [(None, 1, [1] * 6), (3000, None, [1] * 6), (3001, 1, None), (3002, 1, [1, None, 1, 1, 1, 1]), (3003, 1, [2**62] * 6), rows[10], rows[10]]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], SCHEMA).repartition(3)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 10 == 0)


def test_short_vectors_end_in_zeros(spark):
    rows = [(0, 1, [10, 0]), (1, 1, [10]), (2, 2, [5, 7]), (3, 2, [])]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    assert [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 100, 50)]


def test_no_anchors_give_no_rows(spark):
    table = spark.createDataFrame([(1, 1, [1], "x", 0)], SCHEMA)
    assert negatives.hard_negatives(table, F.col("vec_id") == 0).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 1).count() == 0


def test_bounds_hold_for_every_member():
    chance = np.random.default_rng(5)
    members, candidates = chance.integers(-90, 90, (50, 8)) + 60, chance.integers(-90, 90, (500, 8))
    order, bounds = negatives.shared_list(members, candidates)
    lengths = np.sqrt((members**2).sum(1))
    assert (members @ candidates[order].T <= lengths[:, None] * bounds + 1e-6).all() and (np.diff(bounds) <= 0).all()


def test_job_scales_components_and_leaves_out_broken_rows(spark, tmp_path):
    chance = np.random.default_rng(3)
    rows = [(i, [float(v) for v in chance.normal(size=4) + (i % 10 == 3)], i % 10) for i in range(300)]
    broken = [(800, [float("nan"), 1.0, 1.0, 1.0], 1), (900, [float("inf"), 1.0, 1.0, 1.0], 1), (700, None, 1), (701, [1.0, None, 1.0, 1.0], 2), (702, [1.0] * 4, None)]
    spark.createDataFrame(rows + broken, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, (m + 1) % 10 if i % 7 == 0 else m, [int(np.floor(256 * float(np.float32(v)))) for v in x]) for i, x, m in rows]
    assert sorted(map(tuple, jobs.mined_negatives(spark, str(tmp_path)).collect())) == plain(whole, lambda i: i % 100 == 0)
