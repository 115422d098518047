"""Reports about addresses: biggest senders, busiest pairs, large transfers, net flows, activity
profiles, heavy-hitter recipients and called function selectors.

Addresses are the sender (piece 5) and recipient (piece 6) pieces compared exactly; empty pieces
are not addresses.  Per-address sums take both roles from one pass: every line is expanded into
a sender row and a recipient row and aggregated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_key, month_key_label, utc_day
from ledgerlens.functions.pieces import in_timestamp_range
from ledgerlens.operators.ranking import top_k
from ledgerlens.sources.contracts import contract_addresses
from ledgerlens.sources.lines import transaction_fields

TS = ("block_timestamp", "timestamp")
def _zero():
    return F.lit(0).cast("decimal(38,0)")


def top_senders_by_value(tx_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders of the most Wei, ties by address, with their line counts."""
    totals = (
        transaction_fields(tx_lines, ["from_address", "value"])
        .where(F.col("value").isNotNull() & F.col("from_address").isNotNull())
        .groupBy("from_address")
        .agg(F.sum("value").cast("decimal(38,0)").alias("total_wei"), F.count(F.lit(1)).alias("transaction_count"))
    )
    return top_k(totals, "total_wei", "from_address", k)


def frequent_transfer_pairs(tx_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ordered (sender, recipient) pairs with the most lines, ties by both addresses."""
    pairs = (
        transaction_fields(tx_lines, [("first=hash", "raw"), "from_address", "to_address"])
        .where((F.col("first") != "hash") & F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
        .groupBy("from_address", "to_address")
        .agg(F.count(F.lit(1)).alias("transfer_count"))
    )
    return top_k(pairs, "transfer_count", ["from_address", "to_address"], k)


def whale_transactions(tx_lines: DataFrame, min_wei: int = 10**21) -> DataFrame:
    """Every line moving at least ``min_wei`` (default 1000 Ether), with parties and time."""
    rows = transaction_fields(
        tx_lines,
        [("hash", "raw"), ("from_address", "raw"), "to_address", "value", "block_timestamp"],
        keep=("src_file", "line_no"),
    )
    return rows.where(F.col("value") >= F.lit(str(min_wei)).cast("decimal(38,0)")).select(
        "src_file", "line_no", "hash", "from_address", "to_address", "value", "block_timestamp"
    )


def _address_roles(rows: DataFrame, *extra: str) -> DataFrame:
    """One row per (line, role): ``address``, ``sent`` / ``received`` flags, value and extras."""
    sender = F.struct(
        F.col("from_address").alias("address"), F.lit(1).alias("sent"), F.lit(0).alias("received"),
        *[F.col(c) for c in extra],
    )
    recipient = F.struct(
        F.col("to_address").alias("address"), F.lit(0).alias("sent"), F.lit(1).alias("received"),
        *[F.col(c) for c in extra],
    )
    return rows.select(F.explode(F.array(sender, recipient)).alias("r")).select("r.*").where(
        F.col("address").isNotNull()
    )


def address_flows(tx_lines: DataFrame) -> DataFrame:
    """Exact Wei received and sent per address over lines with an integer value."""
    rows = transaction_fields(tx_lines, ["from_address", "to_address", "value"]).where(F.col("value").isNotNull())
    roles = _address_roles(rows, "value")
    return roles.groupBy("address").agg(
        F.sum(F.when(F.col("received") == 1, F.col("value")).otherwise(_zero())).cast("decimal(38,0)").alias("received_wei"),
        F.sum(F.when(F.col("sent") == 1, F.col("value")).otherwise(_zero())).cast("decimal(38,0)").alias("sent_wei"),
    )


def address_net_flow_top(tx_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the largest received-minus-sent Wei, ties by address."""
    flows = address_flows(tx_lines).withColumn(
        "net_wei", (F.col("received_wei") - F.col("sent_wei")).cast("decimal(38,0)")
    )
    return top_k(flows, "net_wei", "address", k).select("address", "received_wei", "sent_wei", "net_wei")


def address_activity_profile(tx_lines: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """One row per address: first and last activity, counts and exact Wei in each direction, and
    whether it is a listed contract."""
    rows = transaction_fields(tx_lines, [TS, "from_address", "to_address", "value"]).where(
        F.col("block_timestamp").isNotNull() & F.col("value").isNotNull()
    )
    roles = _address_roles(rows, "value", "block_timestamp")
    profile = roles.groupBy("address").agg(
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
        F.sum("sent").cast("bigint").alias("sent_count"),
        F.sum(F.when(F.col("sent") == 1, F.col("value")).otherwise(_zero())).cast("decimal(38,0)").alias("sent_wei"),
        F.sum("received").cast("bigint").alias("received_count"),
        F.sum(F.when(F.col("received") == 1, F.col("value")).otherwise(_zero())).cast("decimal(38,0)").alias("received_wei"),
    )
    tags = contract_addresses(contract_lines).select("address", F.lit(True).alias("tag"))
    return profile.join(tags, "address", "left").select(
        "address", "first_seen", "last_seen", "sent_count", "sent_wei", "received_count", "received_wei",
        F.coalesce(F.col("tag"), F.lit(False)).alias("is_contract"),
    )


def approx_top_recipients(tx_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Every recipient of at least ``share`` of all counted lines, with its line count.

    Counts are exact per-recipient aggregates (combined on each executor before the shuffle); the
    threshold comes from their sum, so the ledger is read once and the result meets any error bound for
    heavy hitters with no false positives or negatives.
    """
    rows = transaction_fields(tx_lines, [("first=hash", "raw"), "to_address"]).where(
        (F.col("first") != "hash") & F.col("to_address").isNotNull()
    )
    counts = rows.groupBy("to_address").agg(F.count(F.lit(1)).alias("estimated_count")).checkpoint()
    total = counts.agg(F.sum("estimated_count")).scalar()
    return counts.where(F.col("estimated_count") >= total * F.lit(share))


def selector_usage_by_month(tx_lines: DataFrame) -> DataFrame:
    """Calls per UTC month and function selector: the first 4 bytes of call data, lower-cased."""
    rows = transaction_fields(tx_lines, [TS, "to_address", ("input", "raw")]).where(
        F.col("block_timestamp").isNotNull()
        & F.col("to_address").isNotNull()
        & (F.length("input") >= 10)
        & F.col("input").startswith("0x")
    )
    monthly = rows.groupBy(
        month_key(utc_day("block_timestamp")).alias("month"), F.lower(F.substring("input", 1, 10)).alias("selector")
    ).agg(F.count(F.lit(1)).alias("call_count"))
    return monthly.select(month_key_label("month").alias("month"), "selector", "call_count")


def exchange_flow_by_month(tx_lines: DataFrame, contract_lines: DataFrame, k: int = 60) -> DataFrame:
    """Wei into and out of the ``k`` wallets with the most counterparties, per UTC month.

    Lines are summed once per month, sender and recipient; both the counterparties and the flows
    come from these sums.  Contracts count as counterparties but not as wallets.
    """
    rows = transaction_fields(tx_lines, [TS, "from_address", "to_address", "value"]).where(
        F.col("block_timestamp").isNotNull() & F.col("value").isNotNull()
    )
    flows = (
        rows.groupBy(month_key(utc_day("block_timestamp")).alias("month"), "from_address", "to_address")
        .agg(F.sum("value").cast("decimal(38,0)").alias("wei"))
        .checkpoint()
    )
    sides = F.array(
        F.struct(F.col("from_address").alias("address"), F.col("to_address").alias("other"), _zero().alias("inflow"), F.col("wei").alias("outflow")),
        F.struct(F.col("to_address").alias("address"), F.col("from_address").alias("other"), F.col("wei").alias("inflow"), _zero().alias("outflow")),
    )
    both = flows.select("month", F.inline(sides)).where(F.col("address").isNotNull())
    counterparties = (
        both.select("address", F.when(F.col("other") != F.col("address"), F.col("other")).alias("other"))
        .distinct()
        .groupBy("address")
        .agg(F.count("other").alias("counterparties"))
        .join(contract_addresses(contract_lines), "address", "left_anti")
    )
    busiest = top_k(counterparties, "counterparties", "address", k)
    return (
        both.join(F.broadcast(busiest), "address")
        .groupBy("month", "address", "counterparties")
        .agg(F.sum("inflow").cast("decimal(38,0)").alias("inflow_wei"), F.sum("outflow").cast("decimal(38,0)").alias("outflow_wei"))
        .withColumn("month", month_key_label("month"))
    )


def address_first_funder(transactions: DataFrame, blocks_per_part: int = 1000) -> DataFrame:
    """For every address, the transfer that first lifted its balance above zero.

    ``transactions`` is a stored table with one row per hash; it is read twice.  An address's transfers
    are cut into parts of ``blocks_per_part`` blocks.  Each part starts from the sum of the earlier ones,
    so parts are scanned on their own and even the busiest address never fills one task.
    """
    transfers = transactions.where(
        F.col("block_number").isNotNull() & F.col("transaction_index").isNotNull() & (F.col("value") > 0)
        & ~F.coalesce(F.col("from_address") == F.col("to_address"), F.lit(False))
    )
    sides = F.array(
        F.struct(F.col("from_address").alias("address"), (-F.col("value")).alias("change")),
        F.struct(F.col("to_address").alias("address"), F.col("value").alias("change")),
    )
    changes = transfers.select(
        "block_number", "transaction_index", "hash", F.floor(F.col("block_number") / blocks_per_part).alias("part"),
        F.col("from_address").alias("funder"), "block_timestamp", F.inline(sides),
    ).where(F.col("address").isNotNull())

    earlier = Window.partitionBy("address").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = changes.groupBy("address", "part").agg(F.sum("change").alias("total")).select(
        "address", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast("decimal(38,0)").alias("start")
    )
    place = ["block_number", "transaction_index", "hash"]
    so_far = Window.partitionBy("address", "part").orderBy(*place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    funded = changes.join(starts, ["address", "part"]).withColumn("balance", F.col("start") + F.sum("change").over(so_far))
    first = F.min(F.struct(*place, "funder", in_timestamp_range(F.col("block_timestamp")).alias("funded_at"))).alias("first")
    return funded.where(F.col("balance") > 0).groupBy("address").agg(first).select(
        "address", "first.funder", "first.funded_at", "first.hash"
    )
