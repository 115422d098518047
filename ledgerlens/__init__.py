"""Spark-native analytics over raw public-ledger exports.

The library reads the transaction, block and contract exports as the raw text lines they arrive
in, types the fields each report needs with built-in Spark SQL expressions, and computes monthly
volume, top contracts and miners, gas price trends, data-quality checks, scam-flow reports, graph
measures and streaming variants of the headline reports.  Wei amounts are kept exact in
``decimal(38,0)``; time buckets are UTC regardless of the session time zone.
"""

__version__ = "0.1.0"
