"""License notices in documents by diagonal voting.

Every run of three words of a document is hashed and joined with the runs of the license templates.
A match at word p of the document and word t of a template votes for the diagonal p - t: an
unchanged notice puts all its votes on one diagonal, and each inserted or dropped word moves the
rest to a neighbouring one.  Votes on neighbouring diagonals are merged and a span counts if enough
of the template's runs stand in it.  The join compares the words themselves besides their hashes.

All work is DataFrame expressions.  The templates are a fixed list, so they are broadcast.

Words are runs of ASCII letters and digits and non-ASCII characters, in lower case.  Null and empty
texts have no words.  Rows that repeat an id are scanned separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 3
#: Phrases that name a license by themselves, wherever all their words stand in a row.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Each has the three words that tell it from its neighbours, if any; they must stand in the text unchanged.
NOTICES = [
    ("mit", None, "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("apache-2", "license version 2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", None, "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", None, "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl", "gnu general public", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "gnu affero general", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("mpl-2", None, "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
#: Names of licenses that differ from each other by a word or a number, so all of their words must stand in a row.
NAMES = [
    *[(f"{short}-{n}", f"gnu {full} public license {version}") for short, full in (("gpl", "general"), ("lgpl", "lesser general"), ("agpl", "affero general"))
      for n in "23" for version in (f"version {n}", f"v{n}")],
    *[(label, f"commons attribution {terms}{end}") for label, terms in (
        ("cc-by", ""), ("cc-by-sa", "sharealike "), ("cc-by-nc", "noncommercial "), ("cc-by-nd", "noderivatives "),
        ("cc-by-nc-sa", "noncommercial sharealike "), ("cc-by-nc-nd", "noncommercial noderivatives "),
    ) for end in ("2", "3", "4", "license", "international")],
]
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _runs(words):
    """A hash of every run of words, after a 0 that stands for the text itself."""
    starts = F.when(F.size(words) >= RUN, F.sequence(F.lit(1), F.size(words) - RUN + 1)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(RUN)]))
    return F.concat(F.array(F.lit(0).cast("long")), hashes)


def _templates(spark: SparkSession) -> DataFrame:
    """A row per run of each template, and one that meets every text once."""
    rows = [(label, phrase, True, True, None) for label, phrase in PHRASES.items()]
    rows += [(label, name, False, True, None) for label, name in NAMES] + [(label, notice, False, False, key) for label, key, notice in NOTICES]
    table = spark.createDataFrame(rows, "label string, notice string, phrase boolean, exact boolean, key string")
    table = table.withColumn("terms", _words(F.col("notice"))).withColumn("total", F.size("terms") - RUN + 1)
    runs = table.select("label", "notice", "phrase", "exact", "key", "total", "terms", F.posexplode(_runs(F.col("terms"))).alias("place", "hash"))
    expected = F.slice("terms", F.col("place"), RUN)
    # a notice without a key has it everywhere
    keyed = F.coalesce(F.array_join(expected, " ") == F.col("key"), F.lit(True)).alias("keyed")
    runs = runs.where("place > 0").select("hash", "label", "notice", "phrase", "exact", "total", "place", keyed, expected.alias("expected"))
    text = spark.range(1).select(F.lit(0).cast("long").alias("hash"), *[F.lit(None).cast(runs.schema[c].dataType).alias(c) for c in runs.columns[1:]])
    return runs.union(text)


def license_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_share: float = 0.7, shift: int = 3) -> DataFrame:
    """One row per row of ``documents``: its id, ``n_words`` and ``spans``.

    A span has ``label``, ``begin`` and ``end`` in words, ``phrase`` (true for one of PHRASES) and
    ``share``, the part of the template's runs found in it, at least ``min_share``.  Diagonals up to
    ``shift`` words apart are merged.
    """
    worded = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), _words(F.col(text)).alias("words"))
    runs = worded.select("row", "doc_id", "words", F.posexplode(_runs(F.col("words"))).alias("at", "hash"))
    templates = _templates(documents.sparkSession)
    same = (runs.hash == templates.hash) & (F.expr(f"expected IS NULL OR slice(words, greatest(at, 1), {RUN}) = expected"))
    votes = runs.join(F.broadcast(templates), same).select(
        "row", "doc_id", "label", "notice", "phrase", "exact", "keyed", "total", "place", (F.col("at") - 1).alias("begin"),
        F.when(F.col("label").isNull(), F.size("words")).alias("n_words"),
    )
    votes = votes.where("label IS NULL OR begin >= 0").checkpoint(eager=True)
    diagonals = (
        votes.where("label IS NOT NULL")
        .groupBy("row", "label", "notice", "phrase", "exact", "total", (F.col("begin") - F.col("place") + 1).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.min("begin").alias("low"), F.max("begin").alias("high"), F.max("keyed").alias("keyed"))
    )
    exact = diagonals.where("exact AND votes = total").select(
        "row", "label", F.col("low").alias("begin"), (F.col("high") + RUN).alias("end"), "phrase", F.lit(1.0).alias("share")
    )
    order = Window.partitionBy("row", "label", "notice").orderBy("low", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > shift) | (F.col("low") > F.lag("high").over(order) + RUN + shift)
    chained = diagonals.where("NOT exact").withColumn("_new", F.when(apart, 1).otherwise(0))
    chained = chained.withColumn("_chain", F.sum("_new").over(order))
    merged = chained.groupBy("row", "label", "notice", "_chain", "total").agg(
        F.sum("votes").alias("votes"), F.min("low").alias("begin"), (F.max("high") + RUN).alias("end"), F.max("keyed").alias("keyed")
    )
    near = merged.where(F.col("keyed") & (F.col("votes") >= min_share * F.col("total"))).select("row", "label", "begin", "end", F.lit(False).alias("phrase"), F.least(F.lit(1.0), F.col("votes") / F.col("total")).alias("share"))
    spans = exact.union(near)
    found = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("begin", "end", "label", "phrase", "share"))).alias("spans"))
    none = F.array().cast(found.schema["spans"].dataType)
    texts = votes.where("label IS NULL").select("row", "doc_id", "n_words")
    return texts.join(found, "row", "left").select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("spans", none).alias("spans"))
