"""Runnable jobs: each takes a session and a data folder and returns the report as a DataFrame.

A data folder holds the raw tables ``tx_lines``, ``block_lines``, ``contract_lines`` and
``scam_json`` as Parquet.  Every job reads the whole tables it needs and returns a lazy result;
nothing is collected to the driver.  Jobs that build a table or a file (ingest, rejects, saved
layouts, streams) write it to a new folder under the output or checkpoint folder and return what
they read back from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_label, utc_day
from ledgerlens.functions.pieces import in_timestamp_range
from ledgerlens.plans import addresses, calls, contracts, exports, flows, gas, graph, learning, miners, outcomes, quality, scams, summaries, volume
from ledgerlens.plans.exports import write_text_report
from ledgerlens.session import fresh_folder, output_root
from ledgerlens.sinks.files import run_folder, run_stamp, write_sorted_by, write_table
from ledgerlens.sinks.layouts import numbered_lines
from ledgerlens.sources.lines import read_table
from ledgerlens.sources.receipts import current_receipts, reject_receipt_lines
from ledgerlens.sources.scams import parse_scam_reports
from ledgerlens.sources.text_exports import read_export_files
from ledgerlens.streaming import jobs as streaming
from ledgerlens.streaming.blocks import transactions_with_blocks
from ledgerlens.streaming.silence import dormant_address_alerts
from ledgerlens.streaming.sources import stream_table


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tx_lines")


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "block_lines")


def _contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contract_lines")


def _scams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scam_json")


def _receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receipt_lines")


def _transactions(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row per transaction hash with the named columns of its first arrival."""
    return quality.dedupe_transactions(_tx(spark, root), columns).select("hash", *columns)


def _saved(spark: SparkSession, name: str, report: DataFrame, order: list[str | Column], listing=None) -> DataFrame:
    """Stores a finished report of bounded size, writes its saved file (and its ``listing``) from that,
    and returns the stored rows in ``order``."""
    stored = _stored(spark, report, f"{name}_rows")
    write_text_report(exports.saved_layout(name, stored), run_folder(output_root(spark), name, run_stamp()))
    if listing:
        write_text_report(listing(stored), run_folder(output_root(spark), f"{name}_listing", run_stamp()))
    return stored.orderBy(*order)


# Transaction volume over time.
def monthly_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "monthly_transaction_count", volume.monthly_transaction_count(_tx(spark, root)), ["month"])


def monthly_average_value(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "monthly_average_value", volume.monthly_average_value(_tx(spark, root)), ["month"])


def daily_transaction_stats(spark: SparkSession, root: str) -> DataFrame:
    return volume.daily_transaction_stats(_tx(spark, root))


def cumulative_value_by_month(spark: SparkSession, root: str) -> DataFrame:
    return volume.cumulative_value_by_month(_tx(spark, root))


def monthly_count_growth(spark: SparkSession, root: str) -> DataFrame:
    return volume.monthly_count_growth(_tx(spark, root))


def rolling_7day_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    return volume.rolling_7day_transaction_count(_tx(spark, root))


def active_addresses_by_month(spark: SparkSession, root: str) -> DataFrame:
    return volume.active_addresses_by_month(_tx(spark, root))


def new_senders_by_month(spark: SparkSession, root: str) -> DataFrame:
    return volume.new_senders_by_month(_tx(spark, root))


def zero_value_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return volume.zero_value_share_by_month(_tx(spark, root))


def value_histogram_by_digits(spark: SparkSession, root: str) -> DataFrame:
    return volume.value_histogram_by_digits(_tx(spark, root))


def fee_ceiling_by_month(spark: SparkSession, root: str) -> DataFrame:
    return volume.fee_ceiling_by_month(_tx(spark, root))


def contract_creations_by_month(spark: SparkSession, root: str) -> DataFrame:
    return volume.contract_creations_by_month(_tx(spark, root))


def approx_distinct_senders_by_month(spark: SparkSession, root: str) -> DataFrame:
    return volume.approx_distinct_senders_by_month(_tx(spark, root))


# Contracts.
def top_contracts_by_value(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "top_contracts_by_value", contracts.top_contracts_by_value(_tx(spark, root), _contracts(spark, root)), [F.desc("total_wei"), "address"])


def ranked_top_contracts(spark: SparkSession, root: str) -> DataFrame:
    return contracts.ranked_top_contracts(_tx(spark, root), _contracts(spark, root))


def top_contracts_gas_vs_average(spark: SparkSession, root: str) -> DataFrame:
    return contracts.top_contracts_gas_vs_average(_tx(spark, root), _contracts(spark, root))


def transaction_recipient_types(spark: SparkSession, root: str) -> DataFrame:
    return contracts.transaction_recipient_types(_tx(spark, root), _contracts(spark, root))


def top_contracts_by_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    return contracts.top_contracts_by_transaction_count(_tx(spark, root), _contracts(spark, root))


def top_contracts_per_month(spark: SparkSession, root: str) -> DataFrame:
    return contracts.top_contracts_per_month(_tx(spark, root), _contracts(spark, root))


def erc20_share_of_contract_value(spark: SparkSession, root: str) -> DataFrame:
    return contracts.erc20_share_of_contract_value(_tx(spark, root), _contracts(spark, root))


def contract_deployments_by_month(spark: SparkSession, root: str) -> DataFrame:
    return contracts.contract_deployments_by_month(_contracts(spark, root), _blocks(spark, root))


def contract_selector_index(spark: SparkSession, root: str) -> DataFrame:
    return contracts.contract_selector_index(_contracts(spark, root))


def duplicate_bytecode_groups(spark: SparkSession, root: str) -> DataFrame:
    return contracts.duplicate_bytecode_groups(_contracts(spark, root))


# Miners and blocks.
def top_miners_by_size(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "top_miners_by_size", miners.top_miners_by_size(_blocks(spark, root)), [F.desc("total_size"), "miner"])


def ranked_top_miners(spark: SparkSession, root: str) -> DataFrame:
    return miners.ranked_top_miners(_blocks(spark, root))


def miner_size_ranking(spark: SparkSession, root: str) -> DataFrame:
    return miners.miner_size_ranking(_blocks(spark, root))


def top_miners_by_block_count(spark: SparkSession, root: str) -> DataFrame:
    return miners.top_miners_by_block_count(_blocks(spark, root))


def miner_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    return miners.miner_monthly_share(_blocks(spark, root))


def miner_concentration_by_month(spark: SparkSession, root: str) -> DataFrame:
    return miners.miner_concentration_by_month(_blocks(spark, root))


def block_gas_utilization_by_month(spark: SparkSession, root: str) -> DataFrame:
    return miners.block_gas_utilization_by_month(_blocks(spark, root))


def monthly_block_size_stats(spark: SparkSession, root: str) -> DataFrame:
    return miners.monthly_block_size_stats(_blocks(spark, root))


def average_block_interval_by_month(spark: SparkSession, root: str) -> DataFrame:
    return miners.average_block_interval_by_month(_blocks(spark, root))


# Gas.
def weekly_average_gas_price(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "weekly_average_gas_price", gas.weekly_average_gas_price(_tx(spark, root)), ["month_week"], exports.gas_price_listing)


def weekly_gas_by_recipient_type(spark: SparkSession, root: str) -> DataFrame:
    report = gas.weekly_gas_by_recipient_type(_tx(spark, root), _contracts(spark, root))
    return _saved(spark, "weekly_gas_by_recipient_type", report, ["month_week", "recipient_type"], exports.gas_by_type_listing)


def monthly_average_gas_price(spark: SparkSession, root: str) -> DataFrame:
    return gas.monthly_average_gas_price(_tx(spark, root))


def gas_price_percentiles_by_month(spark: SparkSession, root: str) -> DataFrame:
    return gas.gas_price_percentiles_by_month(_tx(spark, root))


def approx_gas_price_quantiles_by_week(spark: SparkSession, root: str) -> DataFrame:
    return gas.approx_gas_price_quantiles_by_week(_tx(spark, root))


# Ingest and data quality.  Jobs that build a table write it to a new folder and return what
# they read back from it.  Each ingest also stores the lines it leaves out.
def _stored(spark: SparkSession, df: DataFrame, name: str, partitions: dict[str, Column] | None = None) -> DataFrame:
    path = run_folder(output_root(spark), name, run_stamp())
    columns = df.columns
    if not partitions:
        write_table(df, path)
    else:
        write_table(df.withColumns(partitions), path, list(partitions))
    return spark.read.parquet(path).select(*columns)


def _block_month() -> Column:
    return F.coalesce(month_label(utc_day(in_timestamp_range(F.col("block_timestamp")))), F.lit("none"))


def _typed(checked: DataFrame) -> DataFrame:
    return checked.where("typed").drop("typed", "reason", "line")


def ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The typed transaction table, stored partitioned by ``block_month``, the UTC 'yyyy-MM' of
    block time ('none' when the time is not valid), so a filter on it reads only those months.

    The stored table also holds the lines left out of it or of some report, each with a ``reason``.
    """
    checked = _stored(spark, quality.checked_transactions(_tx(spark, root)), "transactions", {"block_month": _block_month()})
    return _typed(checked)


def ingest_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The typed block table; what is stored also holds rejected lines, each with a ``reason``."""
    return _typed(_stored(spark, quality.checked_blocks(_blocks(spark, root)), "blocks"))


def ingest_contracts(spark: SparkSession, root: str) -> DataFrame:
    reject_contract_lines(spark, root)
    return _stored(spark, quality.ingest_contracts(_contracts(spark, root)), "contracts")


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    _stored(spark, reject_receipt_lines(_receipts(spark, root)), "rejected_receipt_lines")
    return _stored(spark, current_receipts(_receipts(spark, root)), "receipts")


def ingest_ledger_file(spark: SparkSession, path: str) -> DataFrame:
    """The typed transactions of one CSV file of any size, each with its line number in the file.

    Headers and lines of another width go to a table of their own, with their numbers.
    """
    lines = read_export_files(spark, path, line_sep=None)
    rejected = quality.reject_transaction_lines(lines).where(F.col("reason").isin("header", "width"))
    numbered = {"line_no": "file_line_no"}
    _stored(spark, rejected.drop("src_file").withColumnsRenamed(numbered), "rejected_ledger_file_lines")
    return _stored(spark, quality.ingest_transactions(lines).drop("src_file").withColumnsRenamed(numbered), "ledger_file")


def reject_transaction_lines(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, quality.reject_transaction_lines(_tx(spark, root)), "rejected_transaction_lines")


def reject_block_lines(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, quality.reject_block_lines(_blocks(spark, root)), "rejected_block_lines")


def reject_contract_lines(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, quality.reject_contract_lines(_contracts(spark, root)), "rejected_contract_lines")


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, quality.dedupe_transactions(_tx(spark, root)), "deduplicated_transactions")


def merge_contracts_dimension(spark: SparkSession, root: str) -> DataFrame:
    store = fresh_folder(spark, "contract-versions")
    quality.upsert_contract_files(_contracts(spark, root), store)
    return quality.stored_contract_dimension(spark, store)


def export_file_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.export_file_quality(_tx(spark, root))


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_transactions(_tx(spark, root), _blocks(spark, root))


def block_transaction_count_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.block_transaction_count_check(_blocks(spark, root), _tx(spark, root))


def block_export_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.block_export_gaps(_blocks(spark, root))


def export_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    return quality.export_lag_histogram(_tx(spark, root))


def late_transaction_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_transaction_lines(_tx(spark, root))


def load_scam_reports(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, parse_scam_reports(_scams(spark, root)), "scam_reports")


# Addresses.
def top_senders_by_value(spark: SparkSession, root: str) -> DataFrame:
    return addresses.top_senders_by_value(_tx(spark, root))


def frequent_transfer_pairs(spark: SparkSession, root: str) -> DataFrame:
    return addresses.frequent_transfer_pairs(_tx(spark, root))


def whale_transactions(spark: SparkSession, root: str) -> DataFrame:
    return addresses.whale_transactions(_tx(spark, root))


def address_net_flow_top(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_net_flow_top(_tx(spark, root))


def address_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_activity_profile(_tx(spark, root), _contracts(spark, root))


def approx_top_recipients(spark: SparkSession, root: str) -> DataFrame:
    return addresses.approx_top_recipients(_tx(spark, root))


def selector_usage_by_month(spark: SparkSession, root: str) -> DataFrame:
    return addresses.selector_usage_by_month(_tx(spark, root))


# Reported scams.
def scam_inflow_by_report(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_inflow_by_report(_tx(spark, root), _scams(spark, root))


def scam_category_monthly_value(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_category_monthly_value(_tx(spark, root), _scams(spark, root))


def scam_victim_counts(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_victim_counts(_tx(spark, root), _scams(spark, root))


def scam_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_status_summary(_scams(spark, root))


def duplicate_scam_reports(spark: SparkSession, root: str) -> DataFrame:
    return scams.duplicate_scam_reports(_scams(spark, root))


def scam_address_index(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_address_index(_tx(spark, root), _scams(spark, root))


def scam_cash_out_destinations(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_cash_out_destinations(_tx(spark, root), _scams(spark, root))


# Saved layouts and whole runs.  Each export writes its file to a new folder and returns what
# it reads back from that file.
def _written(spark: SparkSession, layout: DataFrame, name: str) -> DataFrame:
    path = run_folder(output_root(spark), name, run_stamp())
    write_text_report(layout, path)
    if "json" in layout.columns:
        return spark.read.text(path).select(F.col("value").alias("json"))
    text = spark.read.text(path).select(F.monotonically_increasing_id().alias("position"), F.col("value").alias("text"))
    return numbered_lines(text, [F.col("position")], F.col("text"))


def export_top_contracts_json(spark: SparkSession, root: str) -> DataFrame:
    layout = exports.top_contracts_json(_tx(spark, root), _contracts(spark, root))
    return _written(spark, layout, "top_contracts_json")


def export_weekly_gas_price_json(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, exports.weekly_gas_price_json(_tx(spark, root)), "weekly_gas_price_json")


def export_weekly_gas_price_text(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, exports.weekly_gas_price_text(_tx(spark, root)), "weekly_gas_price_listing")


def export_gas_by_type_lines(spark: SparkSession, root: str) -> DataFrame:
    layout = exports.gas_by_type_lines(_tx(spark, root), _contracts(spark, root))
    return _written(spark, layout, "gas_by_type_listing")


def export_run_stamped_results(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_run_stamped_results(
        spark, _tx(spark, root), _blocks(spark, root), _contracts(spark, root), output_root(spark)
    )


def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    return exports.run_all_reports(
        spark, _tx(spark, root), _blocks(spark, root), _contracts(spark, root), output_root(spark),
        fresh_folder(spark, "staged-exports"),
    )


# Transfer graph.
def address_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graph.address_pagerank(_tx(spark, root))


def address_connected_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.address_connected_components(_tx(spark, root))


def scam_taint_reach(spark: SparkSession, root: str) -> DataFrame:
    return graph.scam_taint_reach(_tx(spark, root), _scams(spark, root))


# Learned models.
def erc20_contract_classifier(spark: SparkSession, root: str) -> DataFrame:
    return learning.erc20_contract_classifier(_contracts(spark, root), fresh_folder(spark, "erc20-model"))


def scam_address_classifier(spark: SparkSession, root: str) -> DataFrame:
    return learning.scam_address_classifier(_tx(spark, root), _scams(spark, root))


def address_behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.address_behaviour_clusters(_tx(spark, root), _contracts(spark, root))


def gas_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    return learning.gas_price_forecast(_tx(spark, root))


def transaction_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return learning.transaction_anomaly_scores(_tx(spark, root))


# Streams over the transaction table, processed to the end of the available lines.  With the same
# ``state_folder``, a later call takes only lines that arrived since and continues from the earlier state.
def streaming_weekly_gas_price(spark: SparkSession, root: str, state_folder: str | None = None) -> DataFrame:
    folder = state_folder or fresh_folder(spark, "streaming-weekly-gas-price")
    return streaming.streaming_weekly_gas_price(
        spark, stream_table(spark, root, "tx_lines"), f"{folder}/result", f"{folder}/checkpoint"
    )


def streaming_hourly_transaction_count(spark: SparkSession, root: str, state_folder: str | None = None) -> DataFrame:
    folder = state_folder or fresh_folder(spark, "streaming-hourly-count")
    return streaming.streaming_hourly_transaction_count(
        spark, stream_table(spark, root, "tx_lines"), f"{folder}/result", f"{folder}/checkpoint"
    )


def streaming_scam_alerts(spark: SparkSession, root: str, state_folder: str | None = None) -> DataFrame:
    folder = state_folder or fresh_folder(spark, "streaming-scam-alerts")
    return streaming.streaming_scam_alerts(
        spark, stream_table(spark, root, "tx_lines"), _scams(spark, root), f"{folder}/alerts", f"{folder}/checkpoint"
    )


def streaming_transactions_with_blocks(spark: SparkSession, root: str, state_folder: str | None = None) -> DataFrame:
    folder = state_folder or fresh_folder(spark, "streaming-transactions-with-blocks")
    return transactions_with_blocks(
        spark, stream_table(spark, root, "tx_lines"), stream_table(spark, root, "block_lines"), f"{folder}/result", f"{folder}/checkpoint"
    )


def streaming_dormant_address_alerts(spark: SparkSession, root: str, state_folder: str | None = None) -> DataFrame:
    folder = state_folder or fresh_folder(spark, "streaming-dormant-addresses")
    return dormant_address_alerts(spark, stream_table(spark, root, "tx_lines"), f"{folder}/alerts", f"{folder}/checkpoint")


# Costs and outcomes, from the receipts.
def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The wide transaction table, stored partitioned by ``block_month`` like the typed transactions."""
    columns = ["block_number", "block_timestamp", "from_address", "to_address", "value", "gas", "gas_price"]
    # receipts meet the transactions where these are already dealt out by hash
    paid = outcomes.with_receipts(_transactions(spark, root, *columns), _receipts(spark, root))
    transactions = _stored(spark, paid, "distinct_transactions")
    wide = outcomes.enriched_transactions(transactions, _blocks(spark, root), _contracts(spark, root), _scams(spark, root))
    return _stored(spark, wide, "enriched_transactions", {"block_month": _block_month()})


def miner_fee_income_by_month(spark: SparkSession, root: str) -> DataFrame:
    transactions = _transactions(spark, root, "block_number", "gas_price")
    return outcomes.miner_fee_income_by_month(transactions, _blocks(spark, root), _receipts(spark, root))


def address_balances_by_month(spark: SparkSession, root: str) -> DataFrame:
    transactions = _transactions(spark, root, "block_timestamp", "from_address", "to_address", "value", "gas_price")
    return outcomes.address_balances_by_month(transactions, _receipts(spark, root))


def contract_call_success_rate(spark: SparkSession, root: str) -> DataFrame:
    transactions = _transactions(spark, root, "to_address", "gas_price")
    return outcomes.contract_call_success_rate(transactions, _contracts(spark, root), _receipts(spark, root))


# Further reports in the same domain.
def gas_price_by_hour_of_week(spark: SparkSession, root: str) -> DataFrame:
    return gas.gas_price_by_hour_of_week(_tx(spark, root))


def scam_activity_window(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_activity_window(_tx(spark, root), _scams(spark, root))


def contract_value_concentration_by_month(spark: SparkSession, root: str) -> DataFrame:
    return contracts.contract_value_concentration_by_month(_tx(spark, root), _contracts(spark, root))


def sender_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return volume.sender_cohort_retention(_tx(spark, root))


def exchange_flow_by_month(spark: SparkSession, root: str) -> DataFrame:
    return addresses.exchange_flow_by_month(_tx(spark, root), _contracts(spark, root))


def address_first_funder(spark: SparkSession, root: str) -> DataFrame:
    columns = ["block_number", "transaction_index", "from_address", "to_address", "value", "block_timestamp"]
    return addresses.address_first_funder(_stored(spark, _transactions(spark, root, *columns), "distinct_transfers"))


def scam_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_campaigns(_scams(spark, root), _tx(spark, root))


def scam_report_lag(spark: SparkSession, root: str) -> DataFrame:
    return scams.scam_report_lag(_scams(spark, root), read_table(spark, root, "scam_filing_json"), _tx(spark, root))


def distinct_senders_any_period(spark: SparkSession, root: str, periods: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Senders per period from daily summaries, which are stored first and can answer later questions too."""
    return summaries.senders_in_periods(_stored(spark, summaries.daily_senders(_tx(spark, root)), "daily_senders"), periods)


def decoded_contract_calls(spark: SparkSession, root: str) -> DataFrame:
    return calls.decoded_contract_calls(_transactions(spark, root, "to_address", "input"))


# Following Wei through addresses.
def _moves(spark: SparkSession, root: str) -> DataFrame:
    return _transactions(spark, root, "block_number", "transaction_index", "block_timestamp", "from_address", "to_address", "value", "gas_price")


def address_balance_at_report(spark: SparkSession, root: str) -> DataFrame:
    filings = read_table(spark, root, "scam_filing_json")
    return flows.address_balance_at_report(_scams(spark, root), filings, _moves(spark, root), _receipts(spark, root))


def fifo_holding_times(spark: SparkSession, root: str) -> DataFrame:
    return flows.fifo_holding_times(_moves(spark, root), _receipts(spark, root))


def rapid_pass_through_transfers(spark: SparkSession, root: str) -> DataFrame:
    return flows.rapid_pass_through_transfers(_moves(spark, root), _receipts(spark, root))


def sender_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return flows.sender_activity_sessions(_transactions(spark, root, "block_timestamp", "from_address", "value"))


def value_cube(spark: SparkSession, root: str) -> DataFrame:
    transactions = _transactions(spark, root, "block_timestamp", "to_address", "value", "gas_price")
    return flows.value_cube(transactions, _contracts(spark, root), _receipts(spark, root))


def ledger_by_address(spark: SparkSession, root: str) -> DataFrame:
    """The whole ledger stored by address, for looking up one address's history."""
    transactions = _transactions(spark, root, "block_number", "block_timestamp", "from_address", "to_address", "value")
    path = write_sorted_by(
        flows.address_entries(transactions), run_folder(output_root(spark), "ledger_by_address", run_stamp()), "address", "block_number", "hash"
    )
    return spark.read.parquet(path)
