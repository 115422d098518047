"""Reports about contracts: who receives the most value and calls, and what contracts contain.

Contract membership is exact string equality between a transaction's recipient piece and piece 0
of a usable contract line; an address listed on several lines counts once.  Totals are computed
per recipient first and only then matched to contracts, so the join sees one row per recipient
(and the busiest recipient is combined on each executor) instead of one row per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_key, month_key_label, utc_day
from ledgerlens.functions.units import wei_to_ether
from ledgerlens.operators.lookups import look_up
from ledgerlens.operators.ranking import rank_top_k, top_k, top_k_per_group
from ledgerlens.sources.blocks import first_block_times
from ledgerlens.sources.contracts import contract_addresses, current_contracts, usable_contract_lines
from ledgerlens.sources.lines import transaction_fields

TS = ("block_timestamp", "timestamp")


def value_by_contract(tx_lines: DataFrame, contract_lines: DataFrame, dedupe_contracts: bool = True) -> DataFrame:
    """Exact Wei received per contract address, over 15-piece lines with an integer value.

    With ``dedupe_contracts=False`` the totals are inner-joined with every usable contract line,
    so an address listed twice appears twice, as a plain join of the raw exports gives.
    """
    totals = (
        transaction_fields(tx_lines, ["to_address", "value"])
        .where(F.col("value").isNotNull() & F.col("to_address").isNotNull())
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.sum("value").cast("decimal(38,0)").alias("total_wei"))
    )
    if dedupe_contracts:
        return totals.join(contract_addresses(contract_lines), "address", "left_semi")
    return totals.join(usable_contract_lines(contract_lines).select("address"), "address")


def top_contracts_by_value(
    tx_lines: DataFrame, contract_lines: DataFrame, k: int = 10, dedupe_contracts: bool = True
) -> DataFrame:
    """The ``k`` contracts that received the most Wei, ties by address, with whole Ether."""
    top = top_k(value_by_contract(tx_lines, contract_lines, dedupe_contracts), "total_wei", "address", k)
    return top.select("address", "total_wei", wei_to_ether(F.col("total_wei")).alias("total_ether"))


def ranked_top_contracts(tx_lines: DataFrame, contract_lines: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_contracts_by_value` with its 1..k rank column."""
    ranked = rank_top_k(value_by_contract(tx_lines, contract_lines), "total_wei", "address", k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "address",
        "total_wei",
        wei_to_ether(F.col("total_wei")).alias("total_ether"),
    )


def top_contracts_gas_vs_average(tx_lines: DataFrame, contract_lines: DataFrame, k: int = 10) -> DataFrame:
    """For the top ``k`` contracts by value: their mean gas supplied against the mean over all
    transactions sent to contracts.

    One pass over the lines sums value and gas per recipient (each over the lines where that
    field is an integer).  The contract rows of that aggregate are checkpointed and give both the top
    ``k`` and the overall mean, so the ledger is read once and no join multiplies rows.
    Rows keep the top-k order.
    """
    per_contract = (
        transaction_fields(tx_lines, ["to_address", "value", "gas"])
        .where(F.col("to_address").isNotNull() & (F.col("value").isNotNull() | F.col("gas").isNotNull()))
        .groupBy(F.col("to_address").alias("address"))
        .agg(
            F.sum("value").cast("decimal(38,0)").alias("total_wei"),
            F.sum(F.col("gas").cast("decimal(38,0)")).alias("gas_total"),
            F.count("gas").alias("gas_lines"),
        )
        .join(contract_addresses(contract_lines), "address", "left_semi")
        .checkpoint()
    )
    overall = per_contract.agg((F.sum("gas_total").cast("double") / F.sum("gas_lines")).alias("overall")).scalar()
    top = top_k(per_contract.where(F.col("total_wei").isNotNull()), "total_wei", "address", k)
    avg_gas = F.when(F.col("gas_lines") > 0, F.col("gas_total").cast("double") / F.col("gas_lines"))
    with_overall = top.select("address", "total_wei", avg_gas.alias("avg_gas"), overall.alias("overall_avg_gas"))
    return with_overall.select(
        "address", "total_wei", "avg_gas", "overall_avg_gas", (F.col("avg_gas") > F.col("overall_avg_gas")).alias("above_average")
    )


def transaction_recipient_types(tx_lines: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Every non-header 15-piece transaction line labelled 'Contract' or 'Wallet' by its recipient.

    Busy recipients are spread over many tasks.
    """
    tx = transaction_fields(tx_lines, [("hash", "raw"), "to_address"], keep=("src_file", "line_no")).where(
        F.col("hash") != "hash"
    )
    tagged = contract_addresses(contract_lines).select(
        F.col("address").alias("to_address"), F.lit("Contract").alias("tag")
    )
    return look_up(tx.checkpoint(), "to_address", tagged).select(
        "src_file",
        "line_no",
        "hash",
        "to_address",
        F.coalesce(F.col("tag"), F.lit("Wallet")).alias("recipient_type"),
    )


def top_contracts_by_transaction_count(tx_lines: DataFrame, contract_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts receiving the most 15-piece transaction lines, ties by address."""
    counts = (
        transaction_fields(tx_lines, ["to_address"])
        .where(F.col("to_address").isNotNull())
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .join(contract_addresses(contract_lines), "address", "left_semi")
    )
    return top_k(counts, "transaction_count", "address", k)


def top_contracts_per_month(tx_lines: DataFrame, contract_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` contracts receiving the most Wei in each UTC month, ranked 1..k."""
    monthly = (
        transaction_fields(tx_lines, [TS, "to_address", "value"])
        .where(F.col("block_timestamp").isNotNull() & F.col("value").isNotNull() & F.col("to_address").isNotNull())
        .groupBy(month_key(utc_day("block_timestamp")).alias("month"), F.col("to_address").alias("address"))
        .agg(F.sum("value").cast("decimal(38,0)").alias("total_wei"))
        .join(contract_addresses(contract_lines), "address", "left_semi")
    )
    ranked = top_k_per_group(monthly, "month", "total_wei", "address", k)
    return ranked.select(month_key_label("month").alias("month"), F.col("rank").cast("int"), "address", "total_wei")


def erc20_share_of_contract_value(tx_lines: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Per UTC month: Wei sent to ERC20 token contracts, to other contracts, and the token share."""
    flags = current_contracts(contract_lines, ["is_erc20"]).select(
        "address", F.coalesce(F.col("is_erc20"), F.lit(False)).alias("erc20")
    )
    monthly = (
        transaction_fields(tx_lines, [TS, "to_address", "value"])
        .where(F.col("block_timestamp").isNotNull() & F.col("value").isNotNull() & F.col("to_address").isNotNull())
        .groupBy(month_key(utc_day("block_timestamp")).alias("month"), F.col("to_address").alias("address"))
        .agg(F.sum("value").alias("total"))
        .join(flags, "address")
    )
    zero = F.lit(0).cast("decimal(38,0)")
    sums = monthly.groupBy("month").agg(
        F.sum(F.when(F.col("erc20"), F.col("total")).otherwise(zero)).cast("decimal(38,0)").alias("erc20_value_wei"),
        F.sum(F.when(~F.col("erc20"), F.col("total")).otherwise(zero)).cast("decimal(38,0)").alias("other_value_wei"),
    )
    both = F.col("erc20_value_wei") + F.col("other_value_wei")
    return sums.select(
        month_key_label("month").alias("month"),
        "erc20_value_wei",
        "other_value_wei",
        F.when(both != 0, F.col("erc20_value_wei").cast("double") / both.cast("double")).alias("erc20_share"),
    )


def contract_deployments_by_month(contract_lines: DataFrame, block_lines: DataFrame) -> DataFrame:
    """Contracts deployed per UTC month of their deployment block, and how many are ERC20."""
    contracts = current_contracts(contract_lines, ["block_number", "is_erc20"]).where(F.col("block_number").isNotNull())
    blocks = first_block_times(block_lines).select(F.col("number").alias("block_number"), "timestamp")
    deployed = contracts.join(blocks, "block_number")
    monthly = deployed.groupBy(month_key(utc_day("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("deployed"), F.count_if(F.col("is_erc20")).alias("erc20")
    )
    return monthly.select(month_key_label("month").alias("month"), "deployed", "erc20")


def contract_selector_index(contract_lines: DataFrame) -> DataFrame:
    """For every listed function selector: contracts exposing it and how many of them are ERC20."""
    selectors = current_contracts(contract_lines, ["function_sighashes", "is_erc20"]).select(
        "address", "is_erc20", F.explode("function_sighashes").alias("raw")
    )
    cleaned = selectors.select(
        "address", "is_erc20", F.regexp_replace("raw", r"^\s+|\s+$", "").alias("selector")
    ).where(F.col("selector") != "")
    pairs = cleaned.dropDuplicates(["address", "selector"])
    return pairs.groupBy("selector").agg(
        F.count(F.lit(1)).alias("contract_count"),
        F.count_if(F.coalesce(F.col("is_erc20"), F.lit(False))).alias("erc20_count"),
    )


def duplicate_bytecode_groups(contract_lines: DataFrame) -> DataFrame:
    """Code shared by two or more distinct contract addresses, grouped by its SHA-256.

    Grouping on the 64-character digest instead of the code itself keeps the shuffle key small
    for code of up to tens of thousands of characters.  An empty code is a code too.
    """
    bytecode = F.coalesce("bytecode", F.lit(""))
    code = current_contracts(contract_lines, ["bytecode"]).select(
        "address",
        F.sha2(bytecode, 256).alias("bytecode_sha256"),
        F.length(bytecode).alias("bytecode_length"),
    )
    groups = code.groupBy("bytecode_sha256").agg(
        F.first("bytecode_length").cast("int").alias("bytecode_length"),
        F.count(F.lit(1)).alias("contract_count"),
        F.min("address").alias("first_address"),
    )
    return groups.where(F.col("contract_count") >= 2)


def contract_value_concentration_by_month(tx_lines: DataFrame, contract_lines: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC month: Wei sent to contracts, the part reaching that month's ``k`` largest
    recipient contracts, and its share, to follow how concentrated popular services are.

    Per-(month, contract) totals are ranked within each month with a group limit, so each
    executor keeps only ``k`` rows per month before the shuffle.
    """
    monthly = (
        transaction_fields(tx_lines, [TS, "to_address", "value"])
        .where(F.col("block_timestamp").isNotNull() & F.col("value").isNotNull() & F.col("to_address").isNotNull())
        .groupBy(month_key(utc_day("block_timestamp")).alias("month"), F.col("to_address").alias("address"))
        .agg(F.sum("value").cast("decimal(38,0)").alias("total_wei"))
        .join(contract_addresses(contract_lines), "address", "left_semi")
    )
    totals = monthly.groupBy("month").agg(
        F.sum("total_wei").cast("decimal(38,0)").alias("contract_value_wei"), F.count(F.lit(1)).alias("contracts")
    )
    top = top_k_per_group(monthly, "month", "total_wei", "address", k).groupBy("month").agg(
        F.sum("total_wei").cast("decimal(38,0)").alias("top_value_wei")
    )
    joined = totals.join(top, "month")
    return joined.select(
        month_key_label("month").alias("month"),
        "contracts",
        "contract_value_wei",
        "top_value_wei",
        F.when(F.col("contract_value_wei") != 0, F.col("top_value_wei").cast("double") / F.col("contract_value_wei").cast("double")).alias("top_share"),
    )
