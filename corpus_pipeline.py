"""From raw documents to a training mixture.

Each stage takes a session, the documents that its predecessor kept and the data folder, and returns
a DataFrame.  ``run`` stores each stage's result before the next one reads it, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language, mixing, near_copies, phrases, secrets
from ledgerlens.session import fresh_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are in none of the labelled languages."""
    found = language.identify(docs, language.fit_languages(docs))
    return found.where(~F.col("language_rejected")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.drop_near_copies(docs, shingle_words=4, max_distance=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ten words in a row with a benchmark item."""
    return phrases.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks the credentials in documents that hold live ones."""
    masked = secrets.redact_live_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for."""
    return mixing.mix_sources(docs.withColumn("n_words", mixing.word_count()), "n_words", entropy=0.95)


STAGES = [
    ("known_languages", known_languages),
    ("without_near_copies", without_near_copies),
    ("without_benchmark", without_benchmark),
    ("without_live_secrets", without_live_secrets),
    ("mixed_sources", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mixture of a data folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
