"""Writing reports to any file system Spark supports, each run in a folder of its own."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_stamp(run_time: datetime.datetime | None = None) -> str:
    """A UTC run stamp without colons, safe in every file system path."""
    moment = run_time or datetime.datetime.now(datetime.timezone.utc)
    return moment.astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H-%M-%S-%fZ")


def write_single_text(df: DataFrame, path: str, column: str) -> str:
    """Write one text column as a single text file in a new folder; fails if the folder exists."""
    df.select(column).coalesce(1).write.mode("errorifexists").text(path)
    return path


def write_lines(df: DataFrame, path: str) -> str:
    """Write ``(line_no, text)`` rows in line order as one text file in a new folder."""
    df.repartition(1).sortWithinPartitions("line_no").select("text").write.mode("errorifexists").text(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a typed table as Parquet in a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_sorted_by(df: DataFrame, path: str, key: str, *then: str, row_group_bytes: int = 16 * 2**20) -> str:
    """Write a table as Parquet in a new folder so that a lookup of one ``key`` reads only a small part of it.

    Files hold ranges of keys, so most are ruled out by their smallest and largest key; a busy key fills several
    files.  Bloom filters rule out row groups that span a key without holding it.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(tasks, key, *then).sortWithinPartitions(key, *then)
    writer = ranged.write.mode("errorifexists").option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.option("parquet.block.size", row_group_bytes).parquet(path)
    return path


def run_folder(root: str, name: str, stamp: str) -> str:
    """Where report ``name`` of the run with ``stamp`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}_{stamp}"


def export_json(df: DataFrame, path: str, order=None, positional: bool = False) -> str:
    """Write a result as JSON in a new folder: Spark's JSON lines by default, or with
    ``positional`` a single file holding one JSON array of positional arrays in ``order``.

    The positional layout gathers the rows into one value, so it is meant for finished reports of
    bounded size (top-k rows, calendar buckets); large tables use the default JSON lines, which
    every executor writes in parallel.
    """
    if not positional:
        df.write.mode("errorifexists").json(path)
        return path
    from ledgerlens.sinks.layouts import positional_json

    return write_single_text(positional_json(df, order or [F.col(c) for c in df.columns]), path, "json")


def export_delimited(df: DataFrame, path: str, order=None, separator: str = ",", header: bool = False) -> str:
    """Write a result as one delimited text file in ``order`` in a new folder.

    Lines are numbered in one ordered pass, so this is meant for finished reports of bounded size;
    large tables use ``df.write.csv``, which every executor writes in parallel.
    """
    from ledgerlens.sinks.layouts import delimited_lines

    return write_lines(delimited_lines(df, order or [F.col(c) for c in df.columns], separator, header), path)
