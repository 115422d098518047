"""Session folders, per-group top-k and export dates against simple direct versions."""

import random

from pyspark.sql import functions as F

from ledgerlens.operators.ranking import top_k_per_group
from ledgerlens.plans.quality import export_date, export_lag_histogram
from ledgerlens.session import checkpoint_root, fresh_folder, output_root
from tests.fixtures import TX_LINES


def test_folders_live_under_the_session_settings(spark):
    root = checkpoint_root(spark).rstrip("/")
    first, second = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)
    assert output_root(spark) == root + "/reports"
    spark.conf.set("ledgerlens.output.dir", "/shared/results/")
    try:
        assert output_root(spark) == "/shared/results"
    finally:
        spark.conf.unset("ledgerlens.output.dir")


def test_top_k_per_group_matches_sorting_each_group(spark):
    rng = random.Random(6)
    rows = [(f"g{rng.randrange(5)}", f"k{i:03d}", rng.randrange(10)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, key string, v bigint")
    got = {(r.g, r.rank): (r.key, r.v) for r in top_k_per_group(df, "g", "v", "key", 3).collect()}
    expected = {}
    for group in {g for g, _, _ in rows}:
        ordered = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1]))[:3]
        for rank, (_, key, v) in enumerate(ordered, start=1):
            expected[(group, rank)] = (key, v)
    assert got == expected


def test_export_dates_come_from_the_first_valid_path_component(spark):
    paths = [
        "transactions/export_date=2016-01-02/file-000-00001.csv",
        "transactions/export_date=2019-02-30/file-000-00002.csv",
        "transactions/file-000-00003.csv",
        "x/export_date=2016-01-02extra/file.csv",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "src_file string")
    got = [None if r.d is None else r.d.isoformat() for r in df.select(export_date(F.col("src_file")).alias("d")).collect()]
    assert got == ["2016-01-02", None, None, None]
    lines = spark.createDataFrame(
        [(paths[0], i + 1, line) for i, line in enumerate(TX_LINES)], "src_file string, line_no bigint, line string"
    )
    lags = {r.lag_days: r.transaction_count for r in export_lag_histogram(lines).collect()}
    assert lags == {124: 3, 123: 2, 1: 2, -1094: 2}
