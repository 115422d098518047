"""Transaction volume over UTC calendar time.

All reports here count transaction lines with exactly 15 comma pieces and a valid
``block_timestamp`` (an integer epoch second in 0..9999-12-31); some also need an integer
``value``.  Repeated lines count each time.  Aggregation runs on compact integer keys and labels
are formatted on the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_index, month_key, month_key_label, utc_day
from ledgerlens.sources.lines import transaction_fields

TS = ("block_timestamp", "timestamp")


def timed_transactions(tx_lines: DataFrame, *fields, keep=()) -> DataFrame:
    """15-piece transaction lines with a valid timestamp, their requested fields, UTC ``day`` and
    integer ``month``; each requested field other than the timestamp must be present as well."""
    parsed = transaction_fields(tx_lines, [TS, *fields], keep=keep)
    names = [f if isinstance(f, str) else f[0].partition("=")[0] for f in fields]
    required = F.col("block_timestamp").isNotNull()
    for name in names:
        required = required & F.col(name).isNotNull()
    day = utc_day("block_timestamp")
    return parsed.where(required).select(*keep, *names, "block_timestamp", day.alias("day")).withColumn(
        "month", month_key(F.col("day"))
    )


def monthly_transaction_count(tx_lines: DataFrame) -> DataFrame:
    """Transactions per UTC month: ``month`` ('yyyy-MM'), ``transaction_count``."""
    counts = timed_transactions(tx_lines).groupBy("month").agg(F.count(F.lit(1)).alias("transaction_count"))
    return counts.select(month_key_label("month").alias("month"), "transaction_count")


def monthly_average_value(tx_lines: DataFrame) -> DataFrame:
    """Mean Wei per transaction per UTC month, zero values included: exact sum / count as double."""
    sums = (
        timed_transactions(tx_lines, "value")
        .groupBy("month")
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    return sums.select(
        month_key_label("month").alias("month"),
        (F.col("total").cast("double") / F.col("n")).alias("avg_value_wei"),
    )


def daily_transaction_stats(tx_lines: DataFrame) -> DataFrame:
    """Per UTC day: count, exact Wei moved and mean gas price in Gwei (not rounded)."""
    daily = (
        timed_transactions(tx_lines, "value", "gas_price")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("value").alias("total_value_wei"),
            F.sum("gas_price").alias("gas_price_total"),
        )
    )
    return daily.select(
        "day",
        "transaction_count",
        F.col("total_value_wei").cast("decimal(38,0)").alias("total_value_wei"),
        (F.col("gas_price_total").cast("double") / F.col("transaction_count") / 1e9).alias("avg_gas_price_gwei"),
    )


def monthly_value_totals(tx_lines: DataFrame) -> DataFrame:
    """Integer ``month`` key, ``transaction_count`` and exact ``total_value_wei`` per UTC month."""
    return (
        timed_transactions(tx_lines, "value")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("value").cast("decimal(38,0)").alias("total_value_wei"),
        )
    )


def cumulative_value_by_month(tx_lines: DataFrame) -> DataFrame:
    """Exact Wei per UTC month and the running total since the first month.

    The running sum is a window over one row per month, a table bounded by the calendar.
    """
    totals = monthly_value_totals(tx_lines)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select(
        month_key_label("month").alias("month"),
        "total_value_wei",
        F.sum("total_value_wei").over(running).cast("decimal(38,0)").alias("cumulative_value_wei"),
    )


def monthly_count_growth(tx_lines: DataFrame) -> DataFrame:
    """Month-over-month change of the monthly count; no bridging of empty months."""
    counts = (
        timed_transactions(tx_lines)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .withColumn("idx", month_index("month"))
    )
    previous = counts.select((F.col("idx") + 1).alias("idx"), F.col("transaction_count").alias("previous_count"))
    joined = counts.join(previous, "idx", "left")
    return joined.select(
        month_key_label("month").alias("month"),
        "transaction_count",
        "previous_count",
        (F.col("transaction_count") / F.col("previous_count") - 1).alias("growth"),
    )


def rolling_7day_transaction_count(tx_lines: DataFrame) -> DataFrame:
    """Daily counts and the total over that day and the six calendar days before it."""
    daily = timed_transactions(tx_lines).groupBy("day").agg(F.count(F.lit(1)).alias("transaction_count"))
    trailing = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "day", "transaction_count", F.sum("transaction_count").over(trailing).alias("trailing_7day_count")
    )


def active_addresses_by_month(tx_lines: DataFrame) -> DataFrame:
    """Distinct senders, recipients and addresses of either kind per UTC month.

    Each (month, address) pair is first reduced with its roles; the monthly counts then add up
    those pairs, so a busy address is combined on each executor before any shuffle.
    """
    base = transaction_fields(tx_lines, [TS, "from_address", "to_address"]).where(
        F.col("block_timestamp").isNotNull()
    ).select(month_key(utc_day("block_timestamp")).alias("month"), "from_address", "to_address")
    roles = base.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.col("from_address").alias("address"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
                F.struct(F.col("to_address").alias("address"), F.lit(0).alias("sent"), F.lit(1).alias("received")),
            )
        ).alias("r"),
    ).where(F.col("r.address").isNotNull())
    per_address = roles.groupBy("month", F.col("r.address").alias("address")).agg(
        F.max("r.sent").alias("sent"), F.max("r.received").alias("received")
    )
    monthly = per_address.groupBy("month").agg(
        F.sum("sent").cast("bigint").alias("active_senders"),
        F.sum("received").cast("bigint").alias("active_recipients"),
        F.count(F.lit(1)).alias("active_addresses"),
    )
    return monthly.select(month_key_label("month").alias("month"), "active_senders", "active_recipients", "active_addresses")


def new_senders_by_month(tx_lines: DataFrame) -> DataFrame:
    """Senders by the UTC month of their first transaction, with the running total."""
    senders = (
        transaction_fields(tx_lines, [TS, "from_address"])
        .where(F.col("block_timestamp").isNotNull() & F.col("from_address").isNotNull())
        .groupBy("from_address")
        .agg(F.min("block_timestamp").alias("first_seen"))
    )
    monthly = senders.groupBy(month_key(utc_day("first_seen")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_senders")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        month_key_label("month").alias("month"),
        "new_senders",
        F.sum("new_senders").over(running).alias("cumulative_senders"),
    )


def zero_value_share_by_month(tx_lines: DataFrame) -> DataFrame:
    """Share of each UTC month's transactions that move no Ether."""
    monthly = (
        timed_transactions(tx_lines, "value")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_if(F.col("value") == 0).alias("zero_value_count"),
        )
    )
    return monthly.select(
        month_key_label("month").alias("month"),
        "transaction_count",
        "zero_value_count",
        (F.col("zero_value_count") / F.col("transaction_count")).alias("zero_value_share"),
    )


def value_histogram_by_digits(tx_lines: DataFrame) -> DataFrame:
    """Transactions and exact Wei per number of decimal digits of the value (0 for zero)."""
    values = transaction_fields(tx_lines, ["value"]).where(F.col("value") >= 0)
    digits = F.when(F.col("value") == 0, 0).otherwise(F.length(F.col("value").cast("string"))).cast("int")
    return values.groupBy(digits.alias("digits")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("value").cast("decimal(38,0)").alias("total_value_wei"),
    )


def fee_ceiling_by_month(tx_lines: DataFrame) -> DataFrame:
    """Exact sum of gas supplied times gas price per UTC month, the most senders offered to pay."""
    rows = timed_transactions(tx_lines, "gas", "gas_price")
    fee = F.try_multiply(F.col("gas").cast("decimal(38,0)"), F.col("gas_price"))
    monthly = (
        rows.select("month", fee.alias("fee"))
        .where(F.col("fee").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("fee").cast("decimal(38,0)").alias("fee_ceiling_wei"))
    )
    return monthly.select(
        month_key_label("month").alias("month"),
        "transaction_count",
        "fee_ceiling_wei",
        (F.col("fee_ceiling_wei").cast("double") / F.col("transaction_count")).alias("avg_fee_ceiling_wei"),
    )


def contract_creations_by_month(tx_lines: DataFrame) -> DataFrame:
    """Contract-creating transactions (an empty recipient piece) per UTC month and their mean gas.

    A recipient piece of spaces is not empty; the mean gas skips lines whose gas is not an integer.
    """
    parsed = transaction_fields(tx_lines, [TS, ("to_address", "raw"), "gas"]).where(
        F.col("block_timestamp").isNotNull() & (F.col("to_address") == "")
    )
    monthly = parsed.groupBy(month_key(utc_day("block_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("creations"), F.avg("gas").alias("avg_gas")
    )
    return monthly.select(month_key_label("month").alias("month"), "creations", "avg_gas")


def approx_distinct_senders_by_month(tx_lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ estimate of distinct senders per UTC month."""
    rows = transaction_fields(tx_lines, [TS, "from_address"]).where(F.col("block_timestamp").isNotNull())
    monthly = rows.groupBy(month_key(utc_day("block_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.approx_count_distinct("from_address", relative_error).alias("distinct_senders"),
    )
    return monthly.select(month_key_label("month").alias("month"), "transaction_count", "distinct_senders")


def sender_cohort_retention(tx_lines: DataFrame) -> DataFrame:
    """For the senders whose first transaction fell into one UTC month: how many send in each later month.

    Lines are first reduced to one row per sender and month, so a busy sender holds at most one row per
    calendar month when its first month is looked up.
    """
    active = (
        transaction_fields(tx_lines, [("block_timestamp", "timestamp"), "from_address"])
        .where(F.col("block_timestamp").isNotNull() & F.col("from_address").isNotNull())
        .select("from_address", month_key(utc_day("block_timestamp")).alias("month"))
        .distinct()
    )
    sender = Window.partitionBy("from_address")
    counts = (
        active.withColumn("cohort", F.min("month").over(sender))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_senders"))
    )
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_senders"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        month_key_label("cohort").alias("cohort"),
        month_key_label("month").alias("month"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        "active_senders",
        "cohort_size",
        (F.col("active_senders") / F.col("cohort_size")).alias("retention"),
    )
