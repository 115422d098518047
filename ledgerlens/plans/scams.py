"""Reports joining the reported-scam list with the transaction export.

Scam addresses and transaction parties are compared after trimming white space and lower-casing,
so padding and case never matter.  The scam list is a curated list whose size does not grow with
the ledger, so its (report, address) pairs are broadcast to the executors; transactions are
first reduced per matched address and only then joined to the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.calendar import month_key, month_key_label, utc_day
from ledgerlens.functions.pieces import in_timestamp_range
from ledgerlens.operators.graph import connected_components
from ledgerlens.sources.lines import transaction_fields
from ledgerlens.sources.scams import normalise_address, parse_scam_reports, scam_addresses, trimmed_lower

TS = ("block_timestamp", "timestamp")
def _zero():
    return F.lit(0).cast("decimal(38,0)")


def _valued_lines(tx_lines: DataFrame, positive: bool = False, timed: bool = False) -> DataFrame:
    fields = [("from_address", "raw"), ("to_address", "raw"), "value"]
    if timed:
        fields.append(TS)
    rows = transaction_fields(tx_lines, fields).where(F.col("value").isNotNull())
    if positive:
        rows = rows.where(F.col("value") > 0)
    if timed:
        rows = rows.where(F.col("block_timestamp").isNotNull())
    return rows.withColumn("recipient", normalise_address(F.col("to_address")))


def scam_inflow_by_report(tx_lines: DataFrame, scam_json: DataFrame) -> DataFrame:
    """Per report: lines and exact Wei reaching its addresses, and distinct senders of them."""
    reports = parse_scam_reports(scam_json)
    pairs = scam_addresses(reports)
    listed = pairs.select("address").distinct()
    per_sender = (
        _valued_lines(tx_lines)
        .join(F.broadcast(listed), F.col("recipient") == F.col("address"), "left_semi")
        .groupBy("recipient", "from_address")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("wei"))
    )
    matched = per_sender.join(F.broadcast(pairs.select("id", F.col("address").alias("recipient"))), "recipient")
    per_report = matched.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("matched_transactions"),
        F.sum("wei").cast("decimal(38,0)").alias("total_wei"),
        F.count_distinct(F.when(F.col("from_address") != "", F.col("from_address"))).alias("distinct_senders"),
    )
    return reports.select("id", "category").join(per_report, "id", "left").select(
        "id",
        "category",
        F.coalesce("matched_transactions", F.lit(0).cast("bigint")).alias("matched_transactions"),
        F.coalesce("total_wei", _zero()).alias("total_wei"),
        F.coalesce("distinct_senders", F.lit(0).cast("bigint")).alias("distinct_senders"),
    )


def _category_addresses(scam_json: DataFrame) -> DataFrame:
    pairs = scam_addresses(parse_scam_reports(scam_json), "category")
    return pairs.select("category", "address").distinct()


def scam_category_monthly_value(tx_lines: DataFrame, scam_json: DataFrame) -> DataFrame:
    """Lines and exact Wei reaching each scam category's addresses per UTC month."""
    categories = _category_addresses(scam_json)
    per_address = (
        _valued_lines(tx_lines, timed=True)
        .join(F.broadcast(categories.select("address").distinct()), F.col("recipient") == F.col("address"), "left_semi")
        .groupBy(month_key(utc_day("block_timestamp")).alias("month"), "recipient")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("wei"))
    )
    joined = per_address.join(F.broadcast(categories.withColumnRenamed("address", "recipient")), "recipient")
    monthly = joined.groupBy("month", "category").agg(
        F.sum("n").cast("bigint").alias("transactions"), F.sum("wei").cast("decimal(38,0)").alias("total_wei")
    )
    return monthly.select(month_key_label("month").alias("month"), "category", "transactions", "total_wei")


def scam_victim_counts(tx_lines: DataFrame, scam_json: DataFrame) -> DataFrame:
    """Per scam category: distinct addresses that sent it funds and the exact Wei they sent."""
    categories = _category_addresses(scam_json)
    per_sender = (
        _valued_lines(tx_lines, positive=True)
        .join(F.broadcast(categories.select("address").distinct()), F.col("recipient") == F.col("address"), "left_semi")
        .groupBy("recipient", normalise_address(F.col("from_address")).alias("victim"))
        .agg(F.sum("value").alias("wei"))
    )
    joined = per_sender.join(F.broadcast(categories.withColumnRenamed("address", "recipient")), "recipient")
    return joined.groupBy("category").agg(
        F.count_distinct("victim").alias("victims"), F.sum("wei").cast("decimal(38,0)").alias("total_wei")
    )


def scam_status_summary(scam_json: DataFrame) -> DataFrame:
    """Reports and distinct listed addresses per status, spelled uniformly."""
    reports = parse_scam_reports(scam_json)
    key = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    keyed = reports.select("id", "addresses", F.when(key.isNull() | (key == ""), "unknown").otherwise(key).alias("status_key"))
    counts = keyed.groupBy("status_key").agg(F.count_distinct("id").alias("reports"))
    addresses = (
        scam_addresses(keyed, "status_key")
        .groupBy("status_key")
        .agg(F.count_distinct("address").alias("distinct_addresses"))
    )
    return counts.join(addresses, "status_key", "left").select(
        "status_key", "reports", F.coalesce("distinct_addresses", F.lit(0).cast("bigint")).alias("distinct_addresses")
    )


def duplicate_scam_reports(scam_json: DataFrame) -> DataFrame:
    """Groups of reports with the same site and the same set of addresses under different ids."""
    reports = parse_scam_reports(scam_json)
    cleaned = F.filter(
        F.transform(F.coalesce(F.col("addresses"), F.array().cast("array<string>")), normalise_address),
        lambda a: a.isNotNull(),
    )
    signed = reports.select(
        "id",
        F.lower(F.regexp_replace(F.col("url"), r"^\s+|\s+$", "")).alias("url_key"),
        F.array_sort(F.array_distinct(cleaned)).alias("address_set"),
    )
    groups = signed.groupBy("url_key", "address_set").agg(
        F.min("id").alias("first_id"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).alias("report_count"),
    )
    return groups.where(F.col("report_count") >= 2).select(
        "first_id", "ids", "report_count", "url_key", F.size("address_set").cast("int").alias("address_count")
    )


def scam_address_index(tx_lines: DataFrame, scam_json: DataFrame) -> DataFrame:
    """One row per listed scam address: reports and categories naming it and Wei it received."""
    pairs = scam_addresses(parse_scam_reports(scam_json), "category")
    index = pairs.groupBy("address").agg(
        F.array_sort(F.collect_set("id")).alias("report_ids"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    received = (
        _valued_lines(tx_lines)
        .join(F.broadcast(index.select("address")), F.col("recipient") == F.col("address"), "left_semi")
        .groupBy(F.col("recipient").alias("address"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("value").cast("decimal(38,0)").alias("received_wei"))
    )
    return index.join(received, "address", "left").select(
        "address",
        "report_ids",
        "categories",
        F.coalesce("transactions", F.lit(0).cast("bigint")).alias("transactions"),
        F.coalesce("received_wei", _zero()).alias("received_wei"),
    )


def scam_cash_out_destinations(tx_lines: DataFrame, scam_json: DataFrame) -> DataFrame:
    """Recipients of positive transfers sent from scam addresses, with counts, Wei and senders."""
    listed = scam_addresses(parse_scam_reports(scam_json)).select("address").distinct()
    rows = (
        _valued_lines(tx_lines, positive=True)
        .withColumn("sender", normalise_address(F.col("from_address")))
        .withColumn("recipient", trimmed_lower(F.col("to_address")))
    )
    out = rows.where(F.col("to_address") != "").join(
        F.broadcast(listed), F.col("sender") == F.col("address"), "left_semi"
    )
    per_pair = out.groupBy("recipient", "sender").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("wei"))
    per_recipient = per_pair.groupBy(F.col("recipient").alias("to_address")).agg(
        F.sum("n").cast("bigint").alias("transfers"),
        F.sum("wei").cast("decimal(38,0)").alias("total_wei"),
        F.count(F.lit(1)).alias("senders"),
    )
    flagged = listed.select(F.col("address").alias("to_address"), F.lit(True).alias("flag"))
    return per_recipient.join(F.broadcast(flagged), "to_address", "left").select(
        "to_address", "transfers", "total_wei", "senders", F.coalesce("flag", F.lit(False)).alias("recipient_is_scam")
    )


def scam_activity_window(tx_lines: DataFrame, scam_json: DataFrame) -> DataFrame:
    """Per report: the first and last block time at which a counted line reached its addresses,
    and the whole UTC days between them; NULL times for reports that received nothing."""
    reports = parse_scam_reports(scam_json)
    pairs = scam_addresses(reports)
    per_address = (
        _valued_lines(tx_lines, timed=True)
        .join(F.broadcast(pairs.select("address").distinct()), F.col("recipient") == F.col("address"), "left_semi")
        .groupBy("recipient")
        .agg(F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last"))
    )
    per_report = (
        per_address.join(F.broadcast(pairs.select("id", F.col("address").alias("recipient"))), "recipient")
        .groupBy("id")
        .agg(F.min("first").alias("first_received"), F.max("last").alias("last_received"))
    )
    joined = reports.select("id", "category").join(per_report, "id", "left")
    days = F.floor(F.col("last_received") / 86400) - F.floor(F.col("first_received") / 86400)
    return joined.select("id", "category", "first_received", "last_received", days.cast("int").alias("active_days"))


def scam_campaigns(scam_json: DataFrame, tx_lines: DataFrame) -> DataFrame:
    """Scam reports linked through shared addresses, with the lines and Wei that reached each group.

    Each report is linked to the smallest report naming the same address, and linked reports form
    connected components.  A report without addresses stands alone.
    """
    reports = parse_scam_reports(scam_json)
    pairs = scam_addresses(reports).checkpoint()
    smallest = pairs.groupBy("address").agg(F.min("id").alias("dst"))
    links = pairs.join(smallest, "address").select(F.col("id").alias("src"), "dst").distinct()
    groups = connected_components(links).select(F.col("node").alias("id"), "component").checkpoint()

    received = (
        _valued_lines(tx_lines)
        .join(F.broadcast(pairs.select("address").distinct()), F.col("recipient") == F.col("address"), "left_semi")
        .groupBy(F.col("recipient").alias("address"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("wei"))
    )
    income = (
        pairs.join(groups, "id").select("component", "address").distinct()
        .join(received, "address", "left")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("addresses"), F.sum("n").alias("n"), F.sum("wei").alias("wei"))
    )
    campaigns = (
        reports.select("id").join(groups, "id", "left")
        .groupBy(F.coalesce("component", "id").alias("campaign_id"))
        .agg(F.array_sort(F.collect_set("id")).alias("report_ids"))
    )
    none = F.lit(0).cast("bigint")
    return campaigns.join(income, F.col("campaign_id") == F.col("component"), "left").select(
        "campaign_id",
        "report_ids",
        F.coalesce("addresses", none).alias("address_count"),
        F.coalesce("n", none).alias("transactions"),
        F.coalesce(F.col("wei").cast("decimal(38,0)"), _zero()).alias("received_wei"),
    )


def first_reports(scam_json: DataFrame, scam_filing_json: DataFrame) -> DataFrame:
    """Every reported address with the time of its first dated filing, or NULL."""
    pairs = scam_addresses(parse_scam_reports(scam_json))
    filings = scam_filing_json.select(F.from_json("doc", schemas.SCAM_FILING_SCHEMA).alias("f")).select("f.*")
    filed = (
        filings.where(in_timestamp_range(F.col("reported_at")).isNotNull())
        .groupBy(F.col("scam_id").alias("id"))
        .agg(F.min("reported_at").alias("reported_at"))
    )
    return pairs.join(filed, "id", "left").groupBy("address").agg(F.min("reported_at").alias("reported_at"))


def scam_report_lag(scam_json: DataFrame, scam_filing_json: DataFrame, tx_lines: DataFrame) -> DataFrame:
    """Per scam address: its first received transfer, its first report and the days between them.

    Days are negative where the report came first, and NULL where either is missing.
    """
    reported = first_reports(scam_json, scam_filing_json)
    received = (
        _valued_lines(tx_lines, positive=True, timed=True)
        .join(F.broadcast(reported.select("address")), F.col("recipient") == F.col("address"), "left_semi")
        .groupBy(F.col("recipient").alias("address"))
        .agg(F.min("block_timestamp").alias("first_received_at"))
    )
    return reported.join(received, "address", "left").select(
        "address",
        "first_received_at",
        "reported_at",
        F.date_diff(utc_day("reported_at"), utc_day("first_received_at")).alias("lag_days"),
    )
