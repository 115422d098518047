"""Graph measures over the transfer graph of the transaction export.

Edges are 15-piece non-header lines with non-empty sender and recipient pieces, compared
exactly; an edge's weight is its number of lines, repeated lines and self-loops included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.graph import connected_components, pagerank, reach_within
from ledgerlens.sources.lines import transaction_fields
from ledgerlens.sources.scams import normalise_address, parse_scam_reports, scam_addresses


def transfer_edges(tx_lines: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``weight`` (line count) of the transfer graph."""
    rows = transaction_fields(tx_lines, [("first=hash", "raw"), "from_address", "to_address"]).where(
        (F.col("first") != "hash") & F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
    )
    return rows.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def address_pagerank(tx_lines: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of every address, edges weighted by their number of lines."""
    ranks = pagerank(transfer_edges(tx_lines))
    return ranks.select(F.col("node").alias("address"), "rank")


def address_connected_components(tx_lines: DataFrame) -> DataFrame:
    """Each address with the smallest address of its connected component and the component size."""
    labels = connected_components(transfer_edges(tx_lines))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("address"), "component", "component_size")


def scam_taint_reach(tx_lines: DataFrame, scam_json: DataFrame, max_hops: int = 3) -> DataFrame:
    """Addresses reached by positive-value transfers within ``max_hops`` of a reported scam address.

    Addresses are trimmed and lower-cased on both sides; every listed address is a source at hop 0.
    """
    rows = transaction_fields(tx_lines, [("from_address", "raw"), ("to_address", "raw"), "value"]).where(
        F.col("value") > 0
    )
    edges = rows.select(
        normalise_address(F.col("from_address")).alias("src"), normalise_address(F.col("to_address")).alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    sources = scam_addresses(parse_scam_reports(scam_json)).select(F.col("address").alias("node"))
    reached = reach_within(edges, sources, max_hops)
    return reached.select(F.col("node").alias("address"), F.col("hop").cast("int").alias("hop"))
