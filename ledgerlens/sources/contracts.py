"""The contract export: the address set, fully parsed lines and the current row per address.

A contract line is usable when it splits into at least five comma pieces (quotes ignored) and is
not a header.  Its address is always piece 0 of that naive split.  The other columns are read as
CSV, where double quotes protect the commas of a selector list; lines from older exports carry no
deployment block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.pieces import as_bigint
from ledgerlens.sources.lines import split_lines

CONTRACT_COLUMNS = ["address", "bytecode", "function_sighashes", "is_erc20", "block_number"]


def usable_contract_lines(contract_lines: DataFrame, min_width: int = schemas.CONTRACT_MIN_WIDTH) -> DataFrame:
    """Contract lines with at least ``min_width`` pieces (five by default) that are not headers,
    plus their ``address``."""
    split = split_lines(contract_lines, ("src_file", "line_no", "line"))
    return split.where(
        (F.size("pieces") >= min_width)
        & (F.get("pieces", 0) != schemas.CONTRACT_HEADER)
    ).select("src_file", "line_no", "line", F.get("pieces", 0).alias("address"))


def contract_addresses(contract_lines: DataFrame, min_width: int = schemas.CONTRACT_MIN_WIDTH) -> DataFrame:
    """Each listed contract address once, compared exactly."""
    return usable_contract_lines(contract_lines, min_width).select("address").distinct()


def _erc20_flag(text):
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed == "true", True).when(trimmed == "false", False)


def parsed_contracts(contract_lines: DataFrame) -> DataFrame:
    """One row per usable contract line with typed CSV fields.

    ``function_sighashes`` is the quoted list split at commas, entries as given, empty when the
    field is empty; ``is_erc20`` is true or false only for those exact words once trimmed;
    ``block_number`` is NULL when absent or not an integer.
    """
    usable = usable_contract_lines(contract_lines)
    csv = F.from_csv(F.col("line"), schemas.CONTRACT_CSV_SCHEMA)
    fields = usable.select("src_file", "line_no", "address", csv.alias("csv"))
    selectors = F.col("csv.function_sighashes")
    return fields.select(
        "src_file",
        "line_no",
        "address",
        F.col("csv.bytecode").alias("bytecode"),
        F.when(selectors.isNull() | (selectors == ""), F.array().cast("array<string>"))
        .otherwise(F.split(selectors, ",", -1))
        .alias("function_sighashes"),
        _erc20_flag(F.col("csv.is_erc20")).alias("is_erc20"),
        as_bigint(F.col("csv.block_number")).alias("block_number"),
    )


def current_contracts(contract_lines: DataFrame, columns: Sequence[str] = CONTRACT_COLUMNS[1:]) -> DataFrame:
    """One row per address, taken from its line in the latest file (then latest line).

    This is the contract dimension after upserting export files in file order: later exports
    override earlier ones, and re-applying a file changes nothing.  ``versions`` counts the
    address's usable lines.  The choice is an aggregate, so repeated addresses are combined on
    each executor before the shuffle, which carries only the named ``columns``.
    """
    latest = F.max(F.struct("src_file", "line_no", *columns)).alias("latest")
    return (
        parsed_contracts(contract_lines)
        .groupBy("address")
        .agg(latest, F.count(F.lit(1)).alias("versions"))
        .select("address", *[f"latest.{c}" for c in (*columns, "src_file", "line_no")], "versions")
    )
