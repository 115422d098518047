"""Exact and near matches of test phrases in training documents through a positional index.

The index is a table of segments.  A segment covers a run of whole documents and holds, for every
term in them, the sorted list of positions where it stands.  A phrase is looked up in each segment by
its rarest terms first: the positions of the rarest one give candidate starts, and every further
term keeps those where it stands at its own offset.  In near matches every term may stand up to
``reach`` words from its offset.

Terms are 64-bit hashes of words.  Phrases come to the executors in blocks of a fixed number, so
neither the number of phrases nor that of documents is limited.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import NON_ALPHANUMERIC, slices, split_words
from ledgerlens.session import fresh_folder

_STRIDE = np.int64(1) << np.int64(32)
#: Segments in a row group of the stored index, and in a batch sent to a search.  Readers hold both whole in memory.
_GROUP_SEGMENTS = 8
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def phrase_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the index of ``documents``, whose ids are whole numbers or null, to the shared folder and returns it.

    Words are runs of ASCII letters and digits and non-ASCII characters, with ASCII letters in lower
    case.  Columns: ``documents`` and ``first``, each document's id and first word number, with
    one ``first`` more; ``terms``, sorted; ``starts``, where each term's list begins; ``positions``.
    """
    schema = "documents array<long>, first array<int>, terms array<long>, starts array<int>, positions array<int>"

    def segments(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), NON_ALPHANUMERIC, lower=True)
                hashes = words.hashes().view(np.int64)
                order = np.argsort(hashes, kind="stable")
                terms, starts = np.unique(hashes[order], return_index=True)
                columns = [part.column("doc_id"), words.first.astype(np.int32), terms, starts.astype(np.int32), order.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c if isinstance(c, pa.Array) else pa.array(c)) for c in columns],
                    ["documents", "first", "terms", "starts", "positions"],
                )

    folder = fresh_folder(documents.sparkSession, "phrase-index")
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.mapInArrow(segments, schema).write.option("parquet.block.row.count.limit", _GROUP_SEGMENTS).parquet(folder)
    return documents.sparkSession.read.schema(schema).parquet(folder)


def indexed_documents(index: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_words`` of every indexed document."""
    numbered = index.select("documents", "first").select(F.posexplode("documents").alias("at", "doc_id"), "first")
    return numbered.select("doc_id", (F.col("first")[F.col("at") + 1] - F.col("first")[F.col("at")]).cast("long").alias("n_words"))


def phrases_of(items: DataFrame, item_id: str = "item_id", text: str = "text", length: int = 10) -> DataFrame:
    """Every run of ``length`` words of each item as ``item_id`` and ``terms``; a shorter item is one phrase."""
    rows = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))

    def windows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), NON_ALPHANUMERIC, lower=True)
                hashes = words.hashes().view(np.int64)
                for item, low, high in zip(part.column("item_id").to_pylist(), words.first, words.first[1:]):
                    if high > low:
                        runs = [hashes[i : i + length] for i in range(low, max(low, high - length) + 1)]
                        runs[0] = hashes[low : min(high, low + length)]
                        lists = pa.array([r.tolist() for r in runs], pa.list_(pa.int64()))
                        yield pa.RecordBatch.from_arrays([pa.array([item] * len(runs), pa.string()), lists], ["item_id", "terms"])

    return rows.mapInArrow(windows, "item_id string, terms array<long>").distinct()


def search_segment(segment: dict, phrases: np.ndarray, lengths: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and word numbers where they start.  ``phrases`` has a row per phrase, padded to
    the longest; ``lengths`` says how many terms count."""
    terms, starts, positions, first = (segment[k] for k in ("terms", "starts", "positions", "first"))
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(phrases):
        return nothing
    used = np.arange(phrases.shape[1]) < lengths[:, None]
    at = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    possible = np.flatnonzero(np.all((terms[at] == phrases) | ~used, axis=1))
    if not len(possible):
        return nothing
    at, used, lengths = at[possible], used[possible], lengths[possible]
    counts = np.diff(np.append(starts, len(positions)))
    rarity = np.argsort(np.where(used, counts[at], np.iinfo(np.int64).max), axis=1, kind="stable")
    postings = np.repeat(np.arange(len(terms)), counts) * _STRIDE + positions
    rows = np.arange(len(possible))
    rarest = at[rows, rarity[:, 0]]
    number = counts[rarest]
    phrase = np.repeat(rows, number)
    inside = np.arange(len(phrase)) - np.repeat(np.cumsum(number) - number, number)
    begin = positions[np.repeat(starts[rarest], number) + inside].astype(np.int64) - np.repeat(rarity[:, 0], number)
    if reach:
        # the rarest term may itself stand off its place
        phrase, begin = np.repeat(phrase, 2 * reach + 1), (begin[:, None] + np.arange(-reach, reach + 1)).ravel()
    owner = np.searchsorted(first, begin, "right") - 1
    fits = (begin >= 0) & (begin + lengths[phrase] <= first[np.minimum(owner + 1, len(first) - 1)])
    phrase, begin, owner = phrase[fits], begin[fits], owner[fits]
    for k in range(0 if reach else 1, phrases.shape[1]):
        offset = rarity[phrase, k]
        due = k < lengths[phrase]
        low = np.maximum(begin + offset - reach, first[owner])
        high = np.minimum(begin + offset + reach, first[owner + 1] - 1)
        key = at[phrase, offset] * _STRIDE
        place = np.minimum(np.searchsorted(postings, key + low), len(postings) - 1)
        kept = ~due | ((postings[place] >= key + low) & (postings[place] <= key + high))
        phrase, begin, owner = phrase[kept], begin[kept], owner[kept]
    return possible[phrase], begin


def find_phrases(index: DataFrame, phrases: DataFrame, reach: int = 0, block: int = 200_000) -> DataFrame:
    """Passages of indexed documents that match ``phrases`` of items.

    Returns ``doc_id``, ``item_id``, ``begin`` and ``end``: the words from begin up to end are
    covered by matches that overlap or touch.  With ``reach`` 0 matches are exact; otherwise each
    term may stand up to ``reach`` words from its place.  ``block`` phrases are searched at a time.
    The search runs at once, and what it finds is checkpointed.
    """
    spark = index.sparkSession
    known = phrases.checkpoint(eager=True)
    blocks = max(1, -(-known.count() // block))
    known = known.withColumn("block", F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)))
    found = None
    for k in range(blocks):
        rows = known.where(F.col("block") == k).select("item_id", "terms").toArrow()
        part = _few_segments_at_a_time(index.mapInArrow(_searcher(rows, reach), "doc_id long, item_id string, begin int, end int"))
        found = part if found is None else found.union(part)
    return found if blocks == 1 else merge_passages(found, ["doc_id", "item_id"])


def _few_segments_at_a_time(search: DataFrame) -> DataFrame:
    """The checkpointed result of ``search``, run on small batches: a segment takes megabytes."""
    conf = search.sparkSession.conf
    usual = conf.get(_BATCH_ROWS)
    conf.set(_BATCH_ROWS, _GROUP_SEGMENTS)
    try:
        return search.checkpoint(eager=True)
    finally:
        conf.set(_BATCH_ROWS, usual)


def _searcher(rows: pa.Table, reach: int):
    items = np.array(rows["item_id"].to_pylist(), object)
    lists = rows["terms"].to_pylist()
    lengths = np.array([len(x) for x in lists], np.int64)
    terms = np.zeros((len(lists), int(lengths.max(initial=1))), np.int64)
    for row, values in zip(terms, lists):
        row[: len(values)] = values
    _, item_no = np.unique([x or "" for x in items], return_inverse=True)

    def search(batches):
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            for i in range(batch.num_rows):
                segment = {name: np.asarray(c[i].values.to_numpy(zero_copy_only=False)) for name, c in columns.items() if name != "documents"}
                phrase, begin = search_segment(segment, terms, lengths, reach)
                order = np.lexsort((begin, item_no[phrase]))
                phrase, begin = phrase[order], begin[order]
                if not len(phrase):
                    continue
                end = begin + lengths[phrase]
                owner = np.searchsorted(segment["first"], begin, "right") - 1
                group = item_no[phrase] * len(segment["first"]) + owner
                starts_anew = np.append(True, (group[1:] != group[:-1]) | (begin[1:] > np.maximum.accumulate(end + group * _STRIDE)[:-1] - group[1:] * _STRIDE))
                heads = np.flatnonzero(starts_anew)
                low = segment["first"][owner[heads]]
                yield pa.RecordBatch.from_arrays(
                    [
                        columns["documents"][i].values.take(pa.array(owner[heads])), pa.array(items[phrase[heads]].tolist(), pa.string()),
                        pa.array((begin[heads] - low).astype(np.int32)), pa.array((np.maximum.reduceat(end, heads) - low).astype(np.int32)),
                    ],
                    ["doc_id", "item_id", "begin", "end"],
                )

    return search


def merge_passages(passages: DataFrame, by: list[str]) -> DataFrame:
    """Joins passages of the same ``by`` that overlap or touch; those columns, ``begin`` and ``end`` remain."""
    order = Window.partitionBy(*by).orderBy("begin", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = passages.withColumn("_new", F.when(F.col("begin") <= reached, 0).otherwise(1))
    grouped = marked.withColumn("_group", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*by, "_group").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("_group")


def contamination(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 10, reach: int = 1) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any phrase of ``items``), ``items``, the
    sorted ids of the items found, and ``n_near_items``, how many items are found if each word of a
    phrase may stand up to ``reach`` words from its place, as after an insertion.  Null texts have no words; items with a null text match nothing.
    Rows that repeat a document id each get all matches of that id."""
    index = phrase_index(documents, doc_id, text)
    wanted = phrases_of(items, length=length)
    passages = find_phrases(index, wanted)
    near = find_phrases(index, wanted, reach).groupBy("doc_id").agg(F.count_distinct("item_id").alias("n_near_items"))
    hit = merge_passages(passages, ["doc_id"]).groupBy("doc_id").agg(F.sum(F.col("end") - F.col("begin")).alias("n_hit"))
    named = passages.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (
        indexed_documents(index)
        .join(near.join(hit.join(named, "doc_id"), "doc_id", "left"), "doc_id", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
        )
    )


def remove_contaminated(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 10) -> DataFrame:
    """``documents`` without those that hold any phrase of ``items``.

    Rows are judged by their own text, also where ids are null or repeated.
    """
    key = F.xxhash64(documents[doc_id], documents[text])
    index = phrase_index(documents.select(key.alias("key"), F.col(text).alias("text")), "key", "text")
    found = find_phrases(index, phrases_of(items, length=length)).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, key == found["_found"], "left_anti")
