"""Credentials in documents, judged by who else holds them.

Candidates come from patterns of credentials.  The hash of every candidate's value is counted over the
whole corpus by distinct repositories and owners: a value that many owners hold is an example copied
from documentation, one that few hold looks live.

All work is DataFrame expressions.  Each text is scanned once; what is found, a few short values per
document, is checkpointed, and counts and positions are worked out from that.

Null and empty texts hold nothing.  Rows that repeat an id are scanned separately.  A null repository
counts as no repository, so its candidates look live unless others hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Patterns by kind, in the order in which spans that start together are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "opaque": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{24,}",
}
BASE_KINDS = ("assign", "access", "hex")
#: What an assignment must hold to be a credential, for finding and for replacing.
ASSIGNED = PATTERNS["assign"].replace("=-]+)", "=-]{8,})")
ANY = "|".join([ASSIGNED, *(PATTERNS[k] for k in ("access", "hex", "opaque"))])


def _found(text: Column, kind: str) -> Column:
    """Matches of a kind in order, each with the number of characters between it and the one before."""
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), F.char_length)
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    return F.struct(F.lit(kind).alias("kind"), F.arrays_zip(matches.alias("match"), gaps.alias("gap")).alias("parts"))


def secret_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "source", copied_owners: int = 3) -> DataFrame:
    """One row per row of ``documents``: its id and ``spans``, sorted by start.

    A span has ``kind``, ``start`` and ``end`` in characters, the end exclusive, ``repositories``
    and ``owners`` that hold its value anywhere in the corpus, and ``live``, true below
    ``copied_owners`` owners.  The owner is the part of ``repository`` before its first slash.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    scanned = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.col(repository).cast("string").alias("repository"),
        F.when(content.rlike(ANY), F.array(*[_found(content, kind) for kind in PATTERNS])).alias("kinds"),
    ).checkpoint(eager=True)
    parts = scanned.where("kinds IS NOT NULL").select("row", "repository", F.explode("kinds").alias("k"))
    parts = parts.select("row", "repository", "k.kind", F.posexplode("k.parts").alias("at", "part")).where("part.match IS NOT NULL")
    reached = F.sum(F.col("part.gap") + F.char_length("part.match")).over(
        Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    )
    value = F.when(F.col("kind") == "assign", F.regexp_extract("part.match", PATTERNS["assign"], 1)).otherwise(F.col("part.match"))
    spans = parts.select(
        "row", "repository", "kind", (reached - F.char_length("part.match")).alias("start"), reached.alias("end"), value.alias("value")
    ).where((F.col("kind") != "assign") | (F.char_length("value") >= 8))
    spans = _without_covered(spans).withColumn("value", F.sha2("value", 256))
    holders = (
        spans.select("value", "repository", F.substring_index("repository", "/", 1).alias("owner"))
        .distinct()
        .groupBy("value")
        .agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    )
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    judged = spans.join(holders, "value").select(
        "row", F.struct("start", order.alias("order"), "end", "kind", "repositories", "owners", (F.col("owners") < copied_owners).alias("live")).alias("span")
    )
    found = judged.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    none = F.array().cast(found.schema["spans"].dataType)
    return scanned.select("row", "doc_id").join(found, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _without_covered(spans: DataFrame) -> DataFrame:
    """Drops opaque values that overlap a span of another kind, which says more about them."""
    named = F.col("kind") != "opaque"
    place = Window.partitionBy("row").orderBy("start", "end", "kind")
    ended = F.max(F.when(named, F.col("end"))).over(place.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.min(F.when(named, F.col("start"))).over(place.rowsBetween(1, Window.unboundedFollowing))
    marked = spans.withColumn("_ended", F.coalesce(ended, F.lit(-1))).withColumn("_begins", begins)
    apart = (F.col("_ended") <= F.col("start")) & (F.col("_begins").isNull() | (F.col("_begins") >= F.col("end")))
    return marked.where(named | apart).drop("_ended", "_begins")


def redact_live_secrets(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "source", mask: str = "[credential]"
) -> DataFrame:
    """``documents`` with every credential masked in texts that hold a live one.

    Texts that hold only widely copied examples, or nothing, stay as they are.  Rows are judged by their
    own text, also where ids are null or repeated.
    """
    key = F.xxhash64(documents[doc_id], documents[text])
    keyed = documents.select(key.alias("key"), F.col(text).alias("text"), F.col(repository).alias("repository"))
    spans = secret_spans(keyed, "key", "text", "repository")
    live = spans.where(F.exists("spans", lambda s: s["live"])).select(F.col("doc_id").alias("_live")).distinct()
    joined = documents.join(live, key == live["_live"], "left")
    masked = F.when(live["_live"].isNotNull(), F.regexp_replace(documents[text], ANY, mask)).otherwise(documents[text])
    return joined.select(*[masked.alias(c) if c == text else documents[c] for c in documents.columns])
