"""Streaming readers for raw export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

LINES_SCHEMA = StructType(
    [
        StructField("src_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


#: Files of any age are read: exports may arrive long after newer ones.
MAX_FILE_AGE = "36500d"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table ``<root>/<name>.parquet`` read as a stream of lines, stored as a
    single file or as a folder of part files."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(f"{root}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_landing(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Lines of export files landing in ``folder`` as Parquet, oldest file first; without a limit, each
    trigger takes all files that have arrived."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
