"""Operators against brute-force versions on small graphs and tables built here."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import graph
from ledgerlens.operators.graph import connected_components, pagerank, reach_within
from ledgerlens.operators.neighbours import previous_value
from ledgerlens.operators.percentiles import exact_percentiles
from ledgerlens.operators.ranking import global_rank


def random_edges(seed=5, nodes=40, edges=120):
    rng = random.Random(seed)
    names = [f"a{i:02d}" for i in range(nodes)]
    out = [(rng.choice(names), rng.choice(names), float(rng.randint(1, 4))) for _ in range(edges)]
    out.append(("hub", "a00", 1.0))
    out.append(("a01", "sink", 2.0))
    return out


def brute_pagerank(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for u, v, w in edges:
        weights[index[u], index[v]] += w
    out = weights.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * weights[i] / out[i]
        r = (1 - damping) / n + damping * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_rounds_move_numbers_instead_of_names(spark, monkeypatch):
    seen, salted = [], graph.salted_edges
    monkeypatch.setattr(graph, "salted_edges", lambda edges, *rest: seen.append(dict(edges.dtypes)) or salted(edges, *rest))
    ranks = pagerank(spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, weight double"))
    assert {r.node for r in ranks.collect()} == {"a", "b"}
    assert seen == [{"src": "bigint", "dst": "bigint", "share": "double"}]


def test_pagerank_matches_power_iteration(spark):
    edges = random_edges()
    df = spark.createDataFrame(edges, "src string, dst string, weight double").groupBy("src", "dst").agg(
        F.sum("weight").alias("weight")
    )
    got = {r.node: r.rank for r in pagerank(df).collect()}
    expected = brute_pagerank(edges)
    assert set(got) == set(expected)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for node, rank in expected.items():
        assert math.isclose(got[node], rank, rel_tol=1e-4)


def test_connected_components_match_union_find(spark):
    edges = [(u, v) for u, v, _ in random_edges(seed=9, nodes=60, edges=45)] + [("z1", "z2"), ("z2", "z3"), ("q", "q")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = {}
    for node in {n for e in edges for n in e}:
        groups.setdefault(find(node), []).append(node)
    expected = {node: min(members) for members in groups.values() for node in members}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_a_long_shuffled_chain_is_one_component(spark):
    names = [f"n{i * 7919 % 2000:04d}" for i in range(2000)]
    got = connected_components(spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string"))
    assert [tuple(r) for r in got.groupBy("component").count().collect()] == [("n0000", 2000)]


def test_reach_within_matches_breadth_first_search(spark):
    edges = [(u, v) for u, v, _ in random_edges(seed=11, nodes=50, edges=70)]
    sources = ["a03", "a07", "lonely"]
    adjacency = {}
    for u, v in edges:
        adjacency.setdefault(u, set()).add(v)
    expected = {s: 0 for s in sources}
    frontier = list(sources)
    for hop in (1, 2, 3):
        nxt = []
        for u in frontier:
            for v in adjacency.get(u, ()):
                if v not in expected:
                    expected[v] = hop
                    nxt.append(v)
        frontier = nxt
    got = reach_within(
        spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([(s,) for s in sources], "node string"), 3
    )
    assert {r.node: r.hop for r in got.collect()} == expected


def nearest_rank(values, p):
    ordered = sorted(values)
    k = math.ceil(p * len(ordered) - 1e-12)
    return ordered[max(k, 1) - 1]


def test_exact_percentiles_split_a_hot_group(spark):
    rng = random.Random(2)
    rows = [("hot", rng.randint(0, 5000)) for _ in range(6000)]
    rows += [("small", v) for v in (5, 1, 9)]
    rows += [("one", 42)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, chunks=16).collect()}
    for group in ("hot", "small", "one"):
        values = [v for g, v in rows if g == group]
        assert got[group].n == len(values)
        assert got[group].min == min(values) and got[group].max == max(values)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert got[group][name] == nearest_rank(values, p), (group, name)


def test_global_rank_is_gap_free_and_ordered(spark):
    rng = random.Random(4)
    rows = [(f"m{i:03d}", rng.randint(0, 30)) for i in range(300)]
    ranked = global_rank(spark.createDataFrame(rows, "miner string, total bigint").repartition(7), "total", "miner")
    got = {r.miner: r.rank for r in ranked.collect()}
    expected = {m: i + 1 for i, (m, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_previous_value_crosses_partitions(spark):
    rng = random.Random(8)
    numbers = sorted(rng.sample(range(10_000), 400))
    rows = [(n, rng.randint(0, 10**9)) for n in numbers]
    got = {r.number: r.prev for r in previous_value(spark.createDataFrame(rows, "number bigint, ts bigint"), "number", "ts", "prev", 9).collect()}
    expected = {n: (rows[i - 1][1] if i else None) for i, (n, _) in enumerate(rows)}
    assert got == expected


def test_running_max_before_crosses_partitions(spark):
    from ledgerlens.operators.neighbours import running_max_before

    rng = random.Random(12)
    keys = sorted(rng.sample(range(100_000), 500))
    rows = [(f"f{k:06d}", rng.randint(0, 10**6)) for k in keys]
    got = {r.k: r.before for r in running_max_before(spark.createDataFrame(rows, "k string, v bigint"), "k", "v", "before", 7).collect()}
    best, expected = None, {}
    for k, v in rows:
        expected[k] = best
        best = v if best is None else max(best, v)
    assert got == expected


def test_graph_operators_split_a_hub(spark):
    from ledgerlens.operators.graph import hot_sources, salted_edges

    rng = random.Random(21)
    edges = [("hub", f"n{i:04d}", 1.0) for i in range(900)] + [(f"n{rng.randrange(900):04d}", f"n{rng.randrange(900):04d}", 1.0) for _ in range(100)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    hot = hot_sources(df, 4)
    assert [r.hot_src for r in hot.collect()] == ["hub"]
    salts = {r.salt for r in salted_edges(df, hot, 4).where("src = 'hub'").select("salt").collect()}
    assert len(salts) == 4
    got = {r.node: r.rank for r in pagerank(df).collect()}
    expected = brute_pagerank([tuple(r) for r in df.collect()])
    for node, rank in expected.items():
        assert math.isclose(got[node], rank, rel_tol=1e-4)


def test_look_up_keeps_every_fact_of_busy_and_missing_keys(spark):
    from ledgerlens.operators.lookups import look_up

    keys = ["busy"] * 50 + ["unlisted"] * 40 + [None] * 30 + ["rare", "other"]
    facts = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    table = spark.createDataFrame([("busy", 1, None), ("rare", 2, "r"), ("unused", 3, "u")], "key string, n int, name string")
    rows = [tuple(r) for r in look_up(facts, "key", table).orderBy("id").collect()]
    expected = {"busy": (1, None), "rare": (2, "r")}
    assert rows == [(i, key, *expected.get(key, (None, None))) for i, key in enumerate(keys)]
