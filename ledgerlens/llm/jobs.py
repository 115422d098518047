"""Jobs that apply the text operators to the tables of a data folder.

Each takes a session and a folder holding ``documents.parquet``, ``benchmark.parquet`` and
``labels.parquet``, covers whole tables and whole texts, and returns one row per document unless its
docstring says otherwise.  Models learn only from documents whose CRC-32 of the id is not divisible by
five; ``held_out`` marks the others, on which accuracy can be measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    alignment, language, licenses, mixing, near_copies, negatives, phrases, repeats, secrets, token_counts, toxicity, url_filter,
)

#: Standing decisions on web addresses.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document with its probability, and whether the text is rejected."""
    documents = _table(spark, folder, "documents")
    model = language.fit_languages(documents.where(~held_out()))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("language_found").alias("lang_pred"), F.col("language_score").alias("score"),
        F.col("language_rejected").alias("rejected"), "cross_entropy",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in runs of ten words shared with a benchmark item, a
    digest of the items found, and how many items are found if words may be slightly out of place."""
    found = phrases.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items", "n_near_items",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens under a public vocabulary, and its characters per token."""
    counted = token_counts.with_token_counts(_table(spark, folder, "documents").select("doc_id", "text"), token_counts.load_vocabulary())
    return counted.select(
        "doc_id", "n_tokens", (F.char_length(F.coalesce("text", F.lit(""))) / F.nullif("n_tokens", F.lit(0))).alias("characters_per_token")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, and the decision at one half."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(documents, model, name="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id in its group of near copies."""
    groups = near_copies.near_copy_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts, positions, and how many look live."""
    found = secrets.secret_spans(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        live.alias("n_live"), (F.size("spans") - live).alias("n_copied"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents, one row for each time a document is read: sources weighted
    so that their entropy is 95 hundredths of that of equal weights."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("n_words"))
    return mixing.mix_sources(sized, "n_words", entropy=0.95)


def token_budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each source gives to training runs of half, all and twice the words of the documents."""
    return mixing.budget_plan(_table(spark, folder, "documents").select("source", mixing.word_count().alias("n_words")), "n_words")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document: places of exact phrases, and labels of all notices."""
    found = licenses.license_spans(_table(spark, folder, "documents"))
    exact = F.filter("spans", lambda s: s["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    begins = F.transform(exact, lambda s: s["begin"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(begins).alias("first_word"),
        F.array_max(begins).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in passages of 35 words that repeat anywhere, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in each document, and how common its links are."""
    aligned = alignment.align_tokens(_table(spark, folder, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    counted = alignment.with_link_counts(aligned.withColumn("groups", digest))
    return counted.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"),
    )


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector of ``embeddings.parquet``, by the inner product of components in
    256ths.  Every seventh row gets the next label, as a share of wrong labels that training has to bear."""
    rows = _table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return negatives.hard_negatives(
        rows.where(finite).select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page of ``pages.parquet`` may be read, judged by its address alone."""
    model = url_filter.fit_url_filter(url_filter.example_urls(spark))
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES, model)
