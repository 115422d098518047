"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent, normalised.  Exponent 1 keeps the
shares, 0 makes all sources equal.  The exponent is searched by interval halving until the weights
reach a target entropy or no source repeats more often than allowed.  The whole budget is then cut into blocks of
equal size.  Each source's documents, in random order and repeated as often as its budget asks for, are laid
evenly over all blocks by their running token total.  So every block holds every source by its weight, give or
take a document, and a random order inside each block mixes them.

A null source is a source of its own.  Documents without tokens cost nothing and stand with their neighbours;
a source that has no others is left out.  Rows are ordered by all their columns, so null and repeated ids do not
matter; rows that are equal throughout stand side by side and are drawn separately.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.timelines import running

#: Exponents tried at once; each round narrows the interval by this factor.
_TRIED = 16
#: Sources up to which their weights are sent to every executor.
MOST_BROADCAST = 100_000


def word_count(text: str = "text") -> Column:
    """Words between white space, a measure of size that needs no vocabulary; 0 for null."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+")).cast("long")


def source_weights(sizes: DataFrame, budget: float | None = None, entropy: float | None = None, max_passes: float | None = 4.0) -> DataFrame:
    """``sizes`` (``source``, ``tokens``) plus ``weight`` and ``passes``, how often each source is read
    to fill ``budget`` tokens (all tokens if None).

    With ``entropy``, the exponent is the largest whose weights reach that part, 0 to 1, of the entropy
    of equal weights; else the smallest at which no source is read more than ``max_passes`` times.
    """
    sizes = sizes.where("tokens > 0").checkpoint(eager=True)
    total, count = sizes.agg(F.sum("tokens").cast("double"), F.count("*")).first()
    if not count:
        return sizes.select("*", F.lit(0.0).alias("weight"), F.lit(0.0).alias("passes"))
    budget = float(budget or total)
    share = F.col("tokens") / F.lit(total)
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        tried = [low + (high - low) * i / _TRIED for i in range(_TRIED + 1)]
        sums = []
        for i, exponent in enumerate(tried):
            raised = F.pow(share, F.lit(exponent))
            sums += [F.sum(raised).alias(f"z{i}"), F.sum(raised * F.log(share)).alias(f"l{i}"), F.max(raised / share).alias(f"m{i}")]
        row = sizes.agg(*sums).first()
        if entropy is not None:
            spread = [math.log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"] for i, a in enumerate(tried)]
            fits = [h >= entropy * math.log(count) - 1e-12 for h in spread]
            at = max([i for i, ok in enumerate(fits) if ok], default=0)
            low, high = tried[at], tried[min(at + 1, _TRIED)]
        else:
            fits = [row[f"m{i}"] / row[f"z{i}"] * budget / total <= max_passes for i in range(len(tried))]
            at = next((i for i, ok in enumerate(fits) if ok), _TRIED)
            low, high = tried[max(at - 1, 0)], tried[at]
    exponent = low if entropy is not None else high
    norm = sizes.agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0]
    weight = F.pow(share, F.lit(exponent)) / F.lit(norm)
    return sizes.select("*", weight.alias("weight"), (weight * F.lit(budget) / F.col("tokens")).alias("passes"))


def budget_plan(documents: DataFrame, tokens: str, source: str = "source", budgets: Sequence[float] = (0.5, 1.0, 2.0), max_passes: float = 4.0) -> DataFrame:
    """What each source gives to training runs of several sizes, one row per source and budget.

    ``budgets`` are multiples of all tokens held.  Weights are as even as possible while no source is read more than
    ``max_passes`` times; for a budget above ``max_passes`` they are the sources' own shares.  A source without tokens is left out.
    """
    sizes = documents.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.count("*").alias("documents"), F.sum(F.coalesce(F.col(tokens), F.lit(0))).cast("long").alias("tokens")
    ).checkpoint(eager=True)
    held = sizes.agg(F.sum("tokens")).first()[0] or 0
    plans = [
        source_weights(sizes, part * held, max_passes=max_passes).withColumn("budget_tokens", F.lit(round(part * held)).cast("long")) for part in budgets
    ]
    return reduce(DataFrame.unionByName, plans).select(
        "budget_tokens", "source", "documents", "tokens", (F.col("tokens") / F.lit(held or 1)).alias("share"), "weight",
        F.round(F.col("weight") * F.col("budget_tokens")).cast("long").alias("planned_tokens"), "passes",
    )


def mix_sources(
    documents: DataFrame, tokens: str, source: str = "source", budget: float | None = None,
    entropy: float | None = None, max_passes: float | None = 4.0, block_tokens: int = 1_000_000, seed: int = 0,
) -> DataFrame:
    """``documents`` as drawn for training, their sizes given by the column ``tokens``: a row for each
    time a document is read, with ``mix_pass`` from 1, ``mix_block`` from 0 and ``mix_place``.  Training reads the
    blocks in order, and each block by ``mix_place``, a random number.  Blocks hold about ``block_tokens``."""
    added = ["mix_pass", "mix_block", "mix_place"]
    kept = documents.drop(*added)
    hashed = [f.name for f in kept.schema if "map<" not in f.dataType.simpleString()]
    rows = kept.select(
        F.struct("*").alias("document"),
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64(*[F.col(f"`{c}`") for c in hashed], F.lit(seed)).alias("chance"),
    )
    sizes = rows.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    plan = source_weights(sizes, budget, entropy, max_passes).select(
        F.col("source").alias("name"), "passes", F.col("tokens").alias("held"), F.ceil(F.col("tokens") / block_tokens).alias("parts")
    )
    plan = plan.checkpoint(eager=True)
    sources, drawn = plan.agg(F.count("*"), F.sum(F.col("passes") * F.col("held"))).first()
    blocks = max(1, math.ceil((drawn or 0) / block_tokens))
    # a short list of sources meets the documents without moving them, hot sources included
    plan = F.broadcast(plan) if sources <= MOST_BROADCAST else plan
    dealt = rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn("part", F.pmod("chance", "parts"))

    # running totals: of a source's earlier parts, and of the documents before this one in its part
    sums = dealt.groupBy("source", "part").agg(F.sum("tokens").alias("own"))
    sums = running(sums, "source", ["part"], {"total": ("sum", "own")}).select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), (F.col("total") - F.col("own")).alias("earlier")
    )
    order = Window.partitionBy("source", "part").orderBy("chance", "tokens")
    inside = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    placed = dealt.join(sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))).withColumn("inside", inside)
    read = placed.select("*", F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int"))).alias("mix_pass"))
    # a document is read if at least half of it fits the budget
    middle = F.col("mix_pass") - 1 + (F.col("earlier") + F.col("inside") + F.col("tokens") / 2) / F.col("held")
    block = F.least(F.floor(middle / F.col("passes") * blocks), F.lit(blocks - 1)).cast("long")
    return read.where(middle <= F.col("passes")).select(
        "document.*", "mix_pass", block.alias("mix_block"), F.xxhash64("chance", "mix_pass").alias("mix_place")
    )
