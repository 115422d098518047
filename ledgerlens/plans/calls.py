"""What transactions ask contracts to do, read from their call data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unsigned_number(digits: Column) -> Column:
    """64 hex digits as an exact unsigned ``decimal(38,0)``; NULL beyond 38 decimal digits."""
    high, low = (F.conv(F.substring(digits, start, 16), 16, 10).cast("decimal(20,0)") for start in (33, 49))
    number = F.try_add(F.try_multiply(high, F.lit(Decimal(2**64))), low).cast("decimal(38,0)")
    return F.when(F.substring(digits, 1, 32) == "0" * 32, number)


def decoded_contract_calls(transactions: DataFrame) -> DataFrame:
    """One row per argument of every call: its position, its 64 hex digits, and what they are as number and as address.

    ``transactions`` is the table of :func:`ledgerlens.plans.quality.dedupe_transactions`.  A call has a recipient and
    call data of a four-byte selector and at least one whole argument.  The data doesn't tell an argument's type, so both readings
    are given where they are possible.
    """
    calls = transactions.where(F.col("to_address").isNotNull() & F.col("input").rlike(r"^0x[0-9a-fA-F]{72,}\z"))
    data = F.lower("input")
    arguments = F.regexp_extract_all(F.substring(data, 11, 2**31 - 1), F.lit("([0-9a-f]{64})"), F.lit(1))
    rows = calls.select("hash", "to_address", F.substring(data, 1, 10).alias("selector"), F.posexplode(arguments).alias("before", "argument"))
    return rows.select(
        "hash", (F.col("before") + 1).alias("position"), "to_address", "selector", "argument", unsigned_number(F.col("argument")).alias("as_number"),
        F.when(F.substring("argument", 1, 24) == "0" * 24, F.concat(F.lit("0x"), F.substring("argument", 25, 40))).alias("as_address"),
    )
