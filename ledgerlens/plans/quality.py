"""Ingest and data quality: typed tables, quarantined lines, deduplication and reconciliation.

The typed tables keep every line of the right width (headers excluded) and turn malformed fields
into NULL instead of dropping the line; the reject tables hold every other line with the first
reason it fails, so typed rows plus rejected header and width lines add up to the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.calendar import utc_day
from ledgerlens.operators.differences import copy_differences
from ledgerlens.operators.neighbours import previous_value, running_max_before
from ledgerlens.plans.upserts import latest_merge_per_file, merge_stamp
from ledgerlens.sources.contracts import current_contracts, parsed_contracts
from ledgerlens.sources.lines import block_fields, split_lines, transaction_fields

KEEP = ("src_file", "line_no")

#: Up to so many export files, one small row for each is sent to every executor.
MOST_BROADCAST_FILES = 500_000


def ingest_transactions(tx_lines: DataFrame) -> DataFrame:
    """Every non-header 15-piece transaction line with all fields typed (bad fields NULL)."""
    names = [name for name, _ in schemas.TRANSACTION_FIELDS]
    parsed = transaction_fields(tx_lines, [("first=hash", "raw"), *names], keep=KEEP)
    return parsed.where(F.col("first") != schemas.TRANSACTION_HEADER).select(*KEEP, *names)


def ingest_blocks(block_lines: DataFrame) -> DataFrame:
    """Every non-header 19-piece block line with all fields typed (bad fields NULL)."""
    names = [name for name, _ in schemas.BLOCK_FIELDS]
    parsed = block_fields(block_lines, [("first=number", "raw"), *names], keep=KEEP)
    return parsed.where(F.col("first") != schemas.BLOCK_HEADER).select(*KEEP, *names)


def _checked(parsed: DataFrame, names: list[str], header: str, width: int, reason: Column) -> DataFrame:
    typed = (F.col("first") != header) & (F.col("width") == width)
    return parsed.select(*KEEP, *names, typed.alias("typed"), reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"))


def checked_transactions(tx_lines: DataFrame) -> DataFrame:
    """Every transaction line once, so that one pass gives both tables: the rows of :func:`ingest_transactions` where ``typed``,
    and those of :func:`reject_transaction_lines` where there is a ``reason``; only these keep their ``line``."""
    names = [name for name, _ in schemas.TRANSACTION_FIELDS]
    fields = [("first=hash", "raw"), ("ts=block_timestamp", "timestamp"), *names]
    parsed = transaction_fields(tx_lines, fields, keep=(*KEEP, "line"), width=None, with_width=True)
    return _checked(parsed, names, schemas.TRANSACTION_HEADER, schemas.TRANSACTION_WIDTH, _transaction_reason())


def checked_blocks(block_lines: DataFrame) -> DataFrame:
    """:func:`checked_transactions` for block lines."""
    names = [name for name, _ in schemas.BLOCK_FIELDS]
    fields = [("first=number", "raw"), ("ts=timestamp", "timestamp"), *names]
    parsed = block_fields(block_lines, fields, keep=(*KEEP, "line"), width=None, with_width=True)
    return _checked(parsed, names, schemas.BLOCK_HEADER, schemas.BLOCK_WIDTH, _block_reason())


def ingest_contracts(contract_lines: DataFrame) -> DataFrame:
    """Every usable contract line with its CSV fields typed."""
    return parsed_contracts(contract_lines)


def _transaction_reason() -> Column:
    return (
        F.when(F.col("first") == schemas.TRANSACTION_HEADER, "header")
        .when(F.col("width") != schemas.TRANSACTION_WIDTH, "width")
        .when(F.col("ts").isNull(), "bad_timestamp")
        .when(F.col("value").isNull(), "bad_value")
        .when(F.col("gas").isNull(), "bad_gas")
        .when(F.col("gas_price").isNull(), "bad_gas_price")
    )


def _block_reason() -> Column:
    return (
        F.when(F.col("first") == schemas.BLOCK_HEADER, "header")
        .when(F.col("width") != schemas.BLOCK_WIDTH, "width")
        .when(F.col("size").isNull(), "bad_size")
        .when(F.col("ts").isNull(), "bad_timestamp")
    )


def reject_transaction_lines(tx_lines: DataFrame) -> DataFrame:
    """Transaction lines that some report cannot use, with the first reason that applies."""
    checked = transaction_fields(
        tx_lines,
        [("first=hash", "raw"), ("ts=block_timestamp", "timestamp"), "value", "gas", "gas_price"],
        keep=(*KEEP, "line"),
        width=None,
        with_width=True,
    )
    return checked.select(*KEEP, _transaction_reason().alias("reason"), "line").where(F.col("reason").isNotNull())


def reject_block_lines(block_lines: DataFrame) -> DataFrame:
    """Block lines that the miner and time-based block reports cannot use, with the first reason."""
    checked = block_fields(
        block_lines,
        [("first=number", "raw"), "size", ("ts=timestamp", "timestamp")],
        keep=(*KEEP, "line"),
        width=None,
        with_width=True,
    )
    return checked.select(*KEEP, _block_reason().alias("reason"), "line").where(F.col("reason").isNotNull())


def reject_contract_lines(contract_lines: DataFrame) -> DataFrame:
    """Contract headers and lines with fewer than five pieces."""
    split = split_lines(contract_lines, (*KEEP, "line"))
    reason = F.when(F.get("pieces", 0) == schemas.CONTRACT_HEADER, "header").when(
        F.size("pieces") < schemas.CONTRACT_MIN_WIDTH, "width"
    )
    return split.select(*KEEP, reason.alias("reason"), "line").where(F.col("reason").isNotNull())


DEDUPED_COLUMNS = [
    "block_number",
    "block_timestamp",
    "from_address",
    "to_address",
    "value",
    "gas",
    "gas_price",
    "input",
]


def dedupe_transactions(tx_lines: DataFrame, columns: Sequence[str] = DEDUPED_COLUMNS) -> DataFrame:
    """One row per transaction hash from its first arrival (smallest file, then line).

    The first arrival is an aggregate over the hash, so copies of one hash are combined on each
    executor before the shuffle; ``copies`` counts the parsed lines carrying the hash.  Only the named
    ``columns`` travel through the shuffle.
    """
    parsed = ingest_transactions(tx_lines).where(F.col("hash").isNotNull())
    first = F.min(F.struct(*KEEP, *columns)).alias("first")
    grouped = parsed.groupBy("hash").agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select("hash", *[F.col(f"first.{c}").alias(c) for c in (*KEEP, *columns)], "copies")


def merge_contracts_dimension(contract_lines: DataFrame) -> DataFrame:
    """The contract dimension after upserting every export file: latest line per address wins."""
    return current_contracts(contract_lines)


def upsert_contract_files(batch_lines: DataFrame, store_path: str) -> str:
    """Upsert the contract lines of whole export files into the stored contract versions.

    Each upsert appends the parsed lines under a new merge folder and never rewrites earlier ones;
    readers take every file from its latest merge, so applying a file again leaves the table
    unchanged.  Returns the new merge's folder.
    """
    folder = f"{store_path.rstrip('/')}/merge={merge_stamp()}"
    parsed_contracts(batch_lines).write.mode("errorifexists").parquet(folder)
    return folder


def stored_contract_dimension(spark, store_path: str) -> DataFrame:
    """The current contract table over the stored versions: the latest line per address wins."""
    versions = latest_merge_per_file(spark.read.parquet(store_path)).drop("merge")
    latest = F.max(F.struct("src_file", "line_no", "bytecode", "function_sighashes", "is_erc20", "block_number")).alias("latest")
    return versions.groupBy("address").agg(latest, F.count(F.lit(1)).alias("versions")).select(
        "address", "latest.bytecode", "latest.function_sighashes", "latest.is_erc20", "latest.block_number",
        "latest.src_file", "latest.line_no", "versions",
    )


def export_file_quality(tx_lines: DataFrame) -> DataFrame:
    """Per transaction export file: lines by class, and accepted lines repeating an earlier hash.

    Every hash has exactly one first accepted line, so a file's repeated lines are its accepted
    lines minus the hashes whose first accepted line it holds; no join back to the lines needed.
    """
    checked = transaction_fields(
        tx_lines,
        [("first=hash", "raw"), ("ts=block_timestamp", "timestamp"), "value", "gas", "gas_price"],
        keep=KEEP,
        width=None,
        with_width=True,
    )
    header = F.col("first") == schemas.TRANSACTION_HEADER
    wrong_width = ~header & (F.col("width") != schemas.TRANSACTION_WIDTH)
    bad = F.col("ts").isNull() | F.col("value").isNull() | F.col("gas").isNull() | F.col("gas_price").isNull()
    classed = checked.select(
        *KEEP,
        "first",
        F.when(header, "header").when(wrong_width, "wrong_width").when(bad, "bad_fields").otherwise("accepted").alias("cls"),
    )
    per_file = classed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("cls") == "header").alias("headers"),
        F.count_if(F.col("cls") == "wrong_width").alias("wrong_width"),
        F.count_if(F.col("cls") == "bad_fields").alias("bad_fields"),
        F.count_if(F.col("cls") == "accepted").alias("accepted"),
    )
    firsts = (
        classed.where(F.col("cls") == "accepted")
        .groupBy("first")
        .agg(F.min(F.struct("src_file", "line_no")).alias("f"))
        .groupBy(F.col("f.src_file").alias("src_file"))
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    joined = per_file.join(firsts, "src_file", "left")
    return joined.select(
        "src_file", "lines", "headers", "wrong_width", "bad_fields", "accepted",
        (F.col("accepted") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeated"),
    )


def held_block_numbers(block_lines: DataFrame) -> DataFrame:
    """Distinct integer piece 0 of 19-piece block lines."""
    return block_fields(block_lines, ["number"]).where(F.col("number").isNotNull()).distinct()


def orphan_transactions(tx_lines: DataFrame, block_lines: DataFrame) -> DataFrame:
    """15-piece transaction lines whose integer block number is not a held block."""
    tx = transaction_fields(tx_lines, [("hash", "raw"), "block_number"], keep=KEEP).where(
        F.col("block_number").isNotNull()
    )
    held = held_block_numbers(block_lines).select(F.col("number").alias("block_number"))
    return tx.join(held, "block_number", "left_anti").select(*KEEP, "hash", "block_number")


def block_transaction_count_check(block_lines: DataFrame, tx_lines: DataFrame) -> DataFrame:
    """Each block's declared transaction count against the distinct hashes held for it."""
    blocks = block_fields(block_lines, ["number", "transaction_count"], keep=KEEP).where(F.col("number").isNotNull())
    first = blocks.groupBy("number").agg(F.min(F.struct("src_file", "line_no", "transaction_count")).alias("f"))
    declared = first.select("number", F.col("f.transaction_count").alias("declared_count"))
    found = (
        transaction_fields(tx_lines, [("hash", "raw"), "block_number"])
        .where(F.col("block_number").isNotNull())
        .dropDuplicates(["block_number", "hash"])
        .groupBy(F.col("block_number").alias("number"))
        .agg(F.count(F.lit(1)).alias("found"))
    )
    joined = declared.join(found, "number", "left")
    found_count = F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    return joined.select(
        "number", "declared_count", found_count.alias("found_count"), (F.col("declared_count") == found_count).alias("matches")
    )


EXPORT_DATE = r"(?:^|/)export_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(?=/|$)"


def export_date(src_file) -> "F.Column":
    """The date of the first ``export_date=YYYY-MM-DD`` path component with a valid date, or NULL."""
    texts = F.regexp_extract_all(src_file, F.lit(EXPORT_DATE), F.lit(1))
    dates = F.transform(texts, lambda t: F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))
    return F.try_element_at(F.array_compact(dates), F.lit(1))


def export_lag_histogram(tx_lines: DataFrame) -> DataFrame:
    """Lines per whole number of days between their block's UTC date and their file's export date."""
    rows = transaction_fields(tx_lines, [("block_timestamp", "timestamp")], keep=("src_file",)).where(
        F.col("block_timestamp").isNotNull()
    )
    dated = rows.select(export_date(F.col("src_file")).alias("exported"), utc_day("block_timestamp").alias("day"))
    lags = dated.where(F.col("exported").isNotNull()).select(F.datediff("exported", "day").cast("int").alias("lag_days"))
    return lags.groupBy("lag_days").agg(F.count(F.lit(1)).alias("transaction_count"))


def late_transaction_lines(tx_lines: DataFrame) -> DataFrame:
    """Lines whose block time is older than the newest block time of some earlier file.

    The horizon of a file is a running maximum over one row per file, computed over range
    partitions of the file names, then joined back to the lines, which stay in place unless there are
    very many files.
    """
    rows = transaction_fields(tx_lines, [("hash", "raw"), ("block_timestamp", "timestamp")], keep=KEEP).where(
        F.col("block_timestamp").isNotNull()
    )
    per_file = rows.groupBy("src_file").agg(F.max("block_timestamp").alias("newest"))
    horizons = running_max_before(per_file, "src_file", "newest", "horizon").select("src_file", "horizon").checkpoint()
    if horizons.count() <= MOST_BROADCAST_FILES:
        horizons = F.broadcast(horizons)
    joined = rows.join(horizons, "src_file").where(F.col("block_timestamp") < F.col("horizon"))
    return joined.select(
        *KEEP, "hash", "block_timestamp", (F.col("horizon") - F.col("block_timestamp")).alias("lateness_seconds")
    )


def export_restatements(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Lines of which two exports of the same files hold different numbers of copies.

    A line that was changed gives one removed and one added row with the same hash.  Line numbers play no role.
    """
    changes = copy_differences(old_lines, new_lines, "src_file", "line")
    change = F.when(F.col("new_copies") > F.col("old_copies"), "added").otherwise("removed")
    return changes.select("src_file", "line", F.substring_index("line", ",", 1).alias("hash"), change.alias("change"), "old_copies", "new_copies")


def block_export_gaps(block_lines: DataFrame) -> DataFrame:
    """Every block whose parent is not held, with the largest smaller block number: the missing blocks lie between.

    The first block of the chain, whose parent is all zeros, is no gap, nor is a mere jump in numbers.
    """
    parsed = block_fields(block_lines, [("first=number", "raw"), "number", "hash", "parent_hash"], keep=KEEP)
    parsed = parsed.where((F.col("first") != schemas.BLOCK_HEADER) & F.col("hash").isNotNull())
    blocks = parsed.groupBy("hash").agg(F.min(F.struct(*KEEP, "number", "parent_hash")).alias("b")).select("hash", "b.number", "b.parent_hash").checkpoint()
    linked = blocks.where(F.col("parent_hash").isNotNull() & ~F.col("parent_hash").rlike(r"^0x0+\z"))
    gaps = linked.join(blocks.select(F.col("hash").alias("parent_hash")), "parent_hash", "left_anti")
    numbers = blocks.where(F.col("number").isNotNull()).select("number", F.col("number").alias("_value")).distinct()
    before = previous_value(numbers, "number", "_value", "previous_number").select("number", "previous_number")
    return gaps.join(before, "number", "left").select("hash", "number", "parent_hash", "previous_number")
