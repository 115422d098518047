"""Mines hard negatives: for an anchor vector and each of its closest vectors of the same label, the closest
vectors of other labels that are still clearly farther away.

Anchors are clustered by direction.  All members of a cluster share one list of candidates, sorted once
by an upper bound: a candidate at angle t to the cluster's centre is at least t - r from every member, if no
member is farther than r from the centre.  A member walks that list until the bound of everything that is left
falls below what it has found, so its result is exact although it sees only a part of the list.

The list is cut into blocks, and anchors into squads of whole clusters where they fit.  A task holds one
squad and one block, whatever the number of vectors; the best finds of each block are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

LEAST_BLOCK, BLOCK, SQUAD, SAMPLE, CLUSTER, MEMBERS_AT_ONCE = 2_048, 65_536, 16_384, 16_384, 64, 128
#: No score of two vectors whose squared lengths stay below this leaves 64 bits.
LONGEST = 2.0**62
#: Bounds are widened by this share of a vector's length, against rounding of angles.
SLACK = 1e-6


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table.column(column).combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and lengths; the zero vector keeps its zeros."""
    vectors = vectors.astype(np.float64)
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(lengths, 1)[:, None], lengths


def shared_list(members: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which a cluster's members walk the candidates, and for each place an upper bound of
    the score with a member of length 1."""
    directions, lengths = _unit(members)
    centre = _unit(directions.mean(0, keepdims=True) * 2.0**20)[0][0]
    radius = np.arccos(np.clip(directions[lengths > 0] @ centre, -1, 1)).max(initial=0)
    directions, lengths = _unit(candidates)
    angles = np.arccos(np.clip(directions @ centre, -1, 1))
    bounds = lengths * (np.cos(np.maximum(angles - radius, 0)) + SLACK)
    order = np.argsort(-bounds)
    return order, bounds[order]


def _best(owner: np.ndarray, score: np.ndarray, ident: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` highest scores of each owner, ties by the smaller id."""
    order = np.lexsort((ident, -score, owner))
    owner = owner[order]
    first = np.searchsorted(owner, owner)
    kept = np.arange(len(owner)) - first < count
    return owner[kept], score[order][kept], ident[order][kept]


def walk(members, candidates, low: np.ndarray, high: np.ndarray, count: int, same: bool) -> tuple[np.ndarray, ...]:
    """Walks a shared list for some members of a cluster.

    ``members`` are (ids, labels, vectors); ``candidates`` too, in list order and with their bounds.  ``low`` and
    ``high`` hold the ranges of scores that each member looks for, one column per range.  Returns the best finds
    as (member * ranges + range, score, candidate id).
    """
    ids, labels, vectors = members
    others, other_labels, other_vectors, bounds = candidates
    ranges = low.shape[1]
    lengths = _unit(vectors)[1]
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    least = low.copy()
    walking, at, step = np.arange(len(ids)), 0, 1024
    while len(walking) and at < len(others):
        part = slice(at, at + step)
        scores = (vectors[walking] @ other_vectors[part].T).astype(np.int64)
        wanted = (labels[walking][:, None] == other_labels[part]) == same
        wanted &= ids[walking][:, None] != others[part]
        news = [found]
        for r in range(ranges):
            row, column = np.nonzero(wanted & (scores >= least[walking, r][:, None]) & (scores <= high[walking, r][:, None]))
            news.append((walking[row] * ranges + r, scores[row, column], others[part][column]))
        found = _best(*(np.concatenate(parts) for parts in zip(*news)), count)
        owners, counts = np.unique(found[0], return_counts=True)
        full = owners[counts == count]
        least.flat[full] = found[1][np.searchsorted(found[0], full, "right") - 1]
        at, step = at + step, min(2 * step, 8192)
        if at < len(others):
            # an equal score may still belong to a smaller id
            walking = walking[lengths[walking] * bounds[at] >= least[walking].min(1)]
    return found


def _search(anchors: pa.Table, candidates: pa.Table, count: int, same: bool, ranges) -> pa.Table:
    """The best finds of a squad in a block; ``ranges`` gives the lowest and highest scores wanted."""
    names = ["anchor_id", "range", "score", "other_id"]
    out = [tuple(np.zeros(0, np.int64) for _ in names)]
    if anchors.num_rows and candidates.num_rows:
        low, high = ranges(anchors)
        ids, labels, clusters = (anchors.column(c).to_numpy() for c in ("vec_id", "label", "cluster"))
        others, other_labels = (candidates.column(c).to_numpy() for c in ("other_vec_id", "other_label"))
        vectors, other_vectors = _matrix(anchors, "vector"), _matrix(candidates, "other_vector")
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(other_vectors).max(initial=0)) * vectors.shape[1]
        if largest < 2.0**53:
            # whole numbers of this size are exact as doubles, which multiply much faster
            vectors, other_vectors = vectors.astype(np.float64), other_vectors.astype(np.float64)
        for cluster in np.unique(clusters):
            inside = np.flatnonzero(clusters == cluster)
            order, bounds = shared_list(vectors[inside], other_vectors)
            listed = (others[order], other_labels[order], other_vectors[order], bounds)
            for start in range(0, len(inside), MEMBERS_AT_ONCE):
                some = inside[start : start + MEMBERS_AT_ONCE]
                owner, score, other = walk((ids[some], labels[some], vectors[some]), listed, low[some], high[some], count, same)
                out.append((ids[some][owner // low.shape[1]], owner % low.shape[1], score, other))
    return pa.table([pa.array(np.concatenate(column)) for column in zip(*out)], names)


FOUND = "anchor_id long, range long, score long, other_id long"


def _merged(found: DataFrame, count: int) -> DataFrame:
    """The best finds of all blocks, with their rank from 1."""
    best = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _centres(sample: np.ndarray) -> np.ndarray:
    """Directions of clusters of about CLUSTER vectors each, by a few rounds of k-means."""
    directions = _unit(sample)[0]
    centres = directions[: min(256, max(1, len(sample) // CLUSTER))]
    for _ in range(5):
        nearest = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
    return centres


def _clustered(anchors: DataFrame) -> DataFrame:
    """Adds ``cluster``, by direction, and ``squad``, which keeps clusters together and anchors few.

    Centres come from up to 16,384 anchors.  They decide how much of a list is walked, not what is found.
    """
    sample = anchors.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    centres = _centres(_matrix(sample, "vector"))

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        directions = _unit(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))[0]
        return pa.array(np.argmax(directions @ centres.T, axis=1).astype(np.int32))

    placed = anchors.withColumn("cluster", nearest("vector")).checkpoint()
    # one row per cluster, 256 at most
    sizes = placed.groupBy("cluster").agg(F.count("*").alias("size")).withColumn(
        "before", F.sum("size").over(Window.orderBy("cluster")) - F.col("size")
    )
    place = F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    return placed.join(F.broadcast(sizes), "cluster").withColumn("squad", F.floor(place / SQUAD).cast("long")).drop("size", "before")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``label``, ``vector`` of whole numbers) that meet ``is_anchor``.

    Scores are inner products; higher ones come first, ties by the smaller id.  An anchor's positives are its best
    rows of the same label.  For each of them, the result holds the best rows of other labels whose score is at least
    ``least_percent`` and at most ``most_percent`` of the positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.  An anchor without positives, and a positive without such rows, give no row.

    Rows with a null id, label, vector or component take no part, nor do vectors with a squared length above 2**62.
    Of rows that share an id, the one with the smallest label and vector counts.  Missing components at the end
    of a vector are zeros.  Other columns are left out.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"), is_anchor.alias("anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (squared <= LONGEST)
    )
    single = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*").checkpoint()
    width, total, wanted = single.agg(F.max(F.size("vector")), F.count("*"), F.count_if("anchor")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not wanted:
        return spark.createDataFrame([], schema)
    padded = single.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    anchors = _clustered(padded.where("anchor").drop("anchor")).checkpoint()

    blocks = max(min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // LEAST_BLOCK)), -(-total // BLOCK))
    squads = anchors.agg(F.max("squad")).first()[0] + 1
    to_squads = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(squads - 1).cast("long"))).alias("squad")
    to_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")

    def search(asking: DataFrame, count: int, same: bool, ranges) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
        # named anew, because both sides of the cogroup come from the same rows
        listed = padded.select(*[F.col(c).alias(f"other_{c}") for c in ("vec_id", "label", "vector")], block, to_squads)
        found = asking.select("*", to_blocks).groupBy("squad", "block").cogroup(listed.groupBy("squad", "block")).applyInArrow(
            lambda a, c: _search(a, c, count, same, ranges), FOUND
        )
        return _merged(found, count)

    def any_score(table: pa.Table):
        edge = np.full((table.num_rows, 1), 2**63 - 1)
        return -edge, edge

    def below_positives(table: pa.Table):
        lists = table.column("scores").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        score = np.zeros((table.num_rows, positives), np.int64)
        given = np.arange(positives) < sizes[:, None]
        score[given] = lists.flatten().to_numpy()
        hundreds, rest = score // 100, score % 100
        low = least_percent * hundreds - (-least_percent * rest // 100)
        high = most_percent * hundreds + most_percent * rest // 100
        # places without a positive want nothing
        return np.where(given, low, 2**63 - 1), np.where(given, high, -(2**63))

    close = search(anchors, positives, True, any_score).select(
        F.col("anchor_id").alias("vec_id"), F.struct("rank", F.col("score").alias("positive_score"), F.col("other_id").alias("positive_id")).alias("positive")
    ).groupBy("vec_id").agg(F.array_sort(F.collect_list("positive")).alias("positives")).checkpoint()
    asking = anchors.join(close.select("vec_id", F.col("positives.positive_score").alias("scores")), "vec_id")
    far = search(asking, negatives, False, below_positives)
    return far.join(close.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id", F.get("positives", F.col("range").cast("int"))["positive_id"].alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
        F.get("positives", F.col("range").cast("int"))["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
