"""Iterative graph algorithms over edge DataFrames.

Edges stay in Spark for the whole computation: every iteration is a join of the edges with the
current per-node state and an aggregation by node.  The prepared edges are checkpointed once and
each new state is checkpointed, so lineage stays one iteration long and a lost executor costs at
most one iteration.  (With adaptive execution a checkpoint does not keep its partitioning, so each
join hash-partitions both sides again.)

A hub, meaning a source holding a large share of all edges, would put all its edges into one task
on every iteration.  So edges are joined on (source, salt): a hot source's edges are spread over
``salts`` buckets by a hash of their target, and only hot nodes' state is copied once per bucket
when it meets the edges.  Hot nodes are those whose degree alone fills a partition's share of the
edges, so there are at most as many hot nodes as partitions and their table is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_sources(edges: DataFrame, n_parts: int) -> DataFrame:
    """Sources whose out-degree is at least the edge count of one partition, with their salts."""
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    total = edges.agg(F.count(F.lit(1))).scalar()
    return degrees.where(F.col("degree") >= total / F.lit(n_parts)).select(
        F.col("src").alias("hot_src"), F.lit(n_parts).alias("salts")
    )


def salted_edges(edges: DataFrame, hot: DataFrame, n_parts: int) -> DataFrame:
    """``edges`` with a ``salt`` (0 unless the source is hot), hash-partitioned by (src, salt) and
    checkpointed."""
    joined = edges.join(F.broadcast(hot), F.col("src") == F.col("hot_src"), "left")
    salt = F.when(F.col("salts").isNotNull(), F.pmod(F.xxhash64("dst"), F.col("salts"))).otherwise(F.lit(0))
    return (
        joined.select(*edges.columns, salt.cast("int").alias("salt"))
        .repartition(n_parts, "src", "salt")
        .checkpoint(eager=True)
    )


def spread_state(state: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Per-node ``state`` keyed ``src`` with one row per salt: every salt of a hot node, salt 0
    otherwise, ready to meet :func:`salted_edges`."""
    joined = state.join(F.broadcast(hot), F.col(key) == F.col("hot_src"), "left")
    salts = F.when(F.col("salts").isNotNull(), F.sequence(F.lit(0), F.col("salts") - 1)).otherwise(F.array(F.lit(0)))
    columns = [c for c in state.columns if c != key]
    return joined.select(F.col(key).alias("src"), *columns, F.explode(salts).alias("salt"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """PageRank of every node of a weighted directed graph; ranks sum to 1.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``.  Each node passes its rank to its
    successors in proportion to edge weight; the rank of nodes without out-edges is spread evenly
    over all nodes.  Iteration stops when no rank changes by more than ``tolerance`` relative;
    the error left is then about ``damping / (1 - damping)`` times that change, under 1e-5
    relative at the default.  Every new state is checkpointed: it refers to the previous state
    twice (its flows and its old ranks), so a plan that is not cut each round doubles in size.
    """
    n_parts = _partitions(edges)
    named = edges.checkpoint(eager=True)
    ends = named.select(F.col("src").alias("name")).union(named.select("dst")).distinct()
    # every round moves all edges, so they carry numbers instead of names
    names = ends.withColumn("node", F.monotonically_increasing_id()).checkpoint(eager=True)
    count = names.count()
    if count == 0:
        return names.select(F.col("name").alias("node"), F.lit(0.0).alias("rank"))
    edges = (
        named.join(names.toDF("src", "src_node"), "src")
        .join(names.toDF("dst", "dst_node"), "dst")
        .select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"), "weight")
        .checkpoint(eager=True)
    )
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    shares = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("share"))
    hot = hot_sources(shares, n_parts).checkpoint(eager=True)
    links = salted_edges(shares, hot, n_parts)
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(False).alias("has_out"))
    nodes = names.select("node").join(has_out, "node", "left").select("node", F.col("has_out").isNull().alias("dangling"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / count).alias("rank")).repartition(n_parts, "node").checkpoint(eager=True)
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    while True:
        flows = links.join(spread_state(ranks.select("node", "rank"), "node", hot), ["src", "salt"]).select(
            F.col("dst").alias("node"), (F.col("rank") * F.col("share")).alias("flow"),
            F.lit(None).cast("double").alias("old"), F.lit(None).cast("boolean").alias("dangling"),
        )
        own = ranks.select("node", F.lit(0.0).alias("flow"), F.col("rank").alias("old"), "dangling")
        base = (1.0 - damping) / count + damping * dangling_mass / count
        updated = (
            flows.unionByName(own)
            .groupBy("node")
            .agg(F.sum("flow").alias("flow"), F.max("old").alias("old"), F.max("dangling").alias("dangling"))
            .select("node", "dangling", (F.lit(base) + damping * F.col("flow")).alias("rank"), "old")
            .checkpoint(eager=True)
        )
        stats = updated.agg(
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("mass"),
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
        ).first()
        ranks = updated.select("node", "dangling", "rank")
        dangling_mass = stats["mass"] or 0.0
        if stats["change"] is None or stats["change"] < tolerance:
            break
    return ranks.join(names, "node").select(F.col("name").alias("node"), "rank")


def connected_components(links: DataFrame) -> DataFrame:
    """Weakly connected components: ``node`` and ``component``, the smallest node of its component.

    ``links`` has ``src`` and ``dst``; direction is ignored.  Each round links every node to the
    smallest node it knows: first its larger neighbours, then its smaller ones.  Both steps keep
    the components and bring nodes closer to their smallest one, so a chain takes a number of
    rounds that grows with the logarithm of its length.  Rounds end only when every link leads
    straight to the smallest node of a component.
    """
    ends = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    larger, smaller = F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    current = ends.select(larger, smaller).distinct().checkpoint(eager=True)
    nodes = current.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    current = current.where("high != low")
    state = None
    while True:
        both = current.union(current.select(F.col("low"), F.col("high"))).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        raised = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        raised = raised.distinct().checkpoint(eager=True)
        lowest = raised.groupBy("high").agg(F.min("low").alias("least"))
        moved = raised.join(lowest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        current = moved.union(lowest.select("high", "least")).distinct().checkpoint(eager=True)
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return nodes.join(current.select(F.col("high").alias("node"), "low"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )


def reach_within(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Nodes reachable from ``sources`` along directed ``edges`` within ``max_hops``, with the
    length of the shortest path (0 for the sources themselves).

    Breadth-first: each hop joins the newest frontier with the edges and removes nodes already
    reached, so every node is expanded once.
    """
    n_parts = _partitions(edges)
    distinct_pairs = edges.select("src", "dst").distinct()
    hot = hot_sources(distinct_pairs, n_parts).checkpoint(eager=True)
    pairs = salted_edges(distinct_pairs, hot, n_parts)
    reached = sources.select("node").distinct().select("node", F.lit(0).alias("hop")).checkpoint(eager=True)
    frontier = reached
    for hop in range(1, max_hops + 1):
        step = spread_state(frontier.select("node"), "node", hot).join(pairs, ["src", "salt"]).select(F.col("dst").alias("node")).distinct()
        fresh = step.join(reached, "node", "left_anti").select("node", F.lit(hop).alias("hop")).checkpoint(eager=True)
        reached = reached.unionByName(fresh).checkpoint(eager=True)
        frontier = fresh
    return reached
