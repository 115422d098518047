"""Reading the CSV export files themselves, from any file system Spark supports.

``src_file`` is the path relative to the export root (``<dataset>/export_date=YYYY-MM-DD/<file>.csv``, its
last three components) and ``line_no`` counts lines within a file from 1.  A large file is read in
splits by many tasks.  Its lines are numbered within each split, and each split starts from the line
count of the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import fresh_folder


_SRC_FILE = r"([^/]+/[^/]+/[^/]+)$"


def scan_export_files(spark: SparkSession, path: str) -> DataFrame:
    """``src_file`` and ``line`` for every line of the CSV files under ``path``, read directly whenever the result is used.

    Only ``\\n`` ends a line.  ``line_no`` is NULL.  That is enough for every report that does not ask which of several
    lines came first; those need :func:`read_export_files`.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    name = F.regexp_extract("_metadata.file_path", _SRC_FILE, 1).alias("src_file")
    return files.select(name, F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def read_export_files(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """``src_file``, ``line_no`` and ``line`` for every line of the CSV files under ``path``.

    By default only ``\\n`` ends a line, so a carriage return stays part of its last piece, as the reports
    expect.  With ``line_sep=None`` a carriage return, alone or before ``\\n``, ends a line too.

    The files are read once, into a table under the checkpoint folder: line counts and lines then come
    from the same splits, even if executors join or leave in between.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    stored = fresh_folder(spark, "export-lines")
    reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    ).write.parquet(stored)
    lines = spark.read.parquet(stored)

    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_path", "split").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = splits.select("file_path", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return lines.join(starts, ["file_path", "split"]).select(
        F.regexp_extract("file_path", _SRC_FILE, 1).alias("src_file"),
        (F.col("start") + F.col("position") - F.col("first") + 1).alias("line_no"),
        "line",
    )


def read_scam_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc`` for every scam report in JSON-lines files under ``path`` (one object per line)."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("value").alias("doc")
    )
