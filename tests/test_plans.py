"""Physical plans of the reports: no Python evaluation, top-k without a full sort, pruned scans."""

import pytest

from ledgerlens import jobs
from tests.conftest import data_dir

REPORTS = [
    "monthly_transaction_count",
    "monthly_average_value",
    "top_contracts_by_value",
    "top_miners_by_size",
    "weekly_average_gas_price",
    "weekly_gas_by_recipient_type",
    "top_contracts_gas_vs_average",
    "monthly_average_gas_price",
    "daily_transaction_stats",
    "active_addresses_by_month",
    "scam_inflow_by_report",
]


@pytest.fixture(autouse=True)
def reports_before_saving(monkeypatch):
    """Lets jobs that save their report return it as computed instead of as read back."""
    monkeypatch.setattr(jobs, "_saved", lambda spark, name, report, *rest: report)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python_and_read_only_the_line_column(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if "FileScan parquet" in line and "tx_lines" in line:
            assert "ReadSchema: struct<line:string>" in line or "struct<line:string>" in line


@pytest.mark.parametrize("name", ["top_contracts_by_value", "top_miners_by_size", "top_senders_by_value", "frequent_transfer_pairs"])
def test_top_k_plans_keep_k_rows_per_partition(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_each_line_is_split_once(spark):
    plan = physical_plan(jobs.weekly_gas_by_recipient_type(spark, data_dir("sf0.01")))
    tx_scan_branch = [line for line in plan.splitlines() if "split(" in line]
    assert len(tx_scan_branch) == 2
