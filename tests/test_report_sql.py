"""Every report that has an SQL statement of its result matches it on the shared test tables."""

import duckdb
import pytest

from ledgerlens import jobs
from ledgerlens.plans.report_sql import TOLERANCES, report_sql, reports_with_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

TABLES = ["tx_lines", "block_lines", "contract_lines", "receipt_lines", "scam_json", "scam_filing_json"]


def duck(root: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_its_sql(spark, name, scale):
    root = data_dir(scale)
    result = getattr(jobs, name)(spark, root)
    expected_rows = duck(root).execute(report_sql(name)).fetchall()
    actual_rows = [tuple(r) for r in result.collect()]
    assert_same_rows(actual_rows, expected_rows, rel=TOLERANCES.get(name, 1e-9))
