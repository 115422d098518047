"""The reported-scam list: one JSON object per document, parsed against a fixed schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas


def parse_scam_reports(scam_json: DataFrame) -> DataFrame:
    """One row per document whose ``id`` is an integer, with the documented keys as columns.

    Strings keep their decoded text untouched; ``addresses`` keeps its entries in order.  A missing
    key or JSON null gives NULL.
    """
    parsed = scam_json.select(F.from_json("doc", schemas.SCAM_SCHEMA).alias("r"))
    return parsed.where(F.col("r.id").isNotNull()).select("r.*")


def trimmed_lower(address: Column) -> Column:
    """An address trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(address, r"^\s+|\s+$", ""))


def normalise_address(address: Column) -> Column:
    """An address trimmed of white space and lower-cased, NULL when nothing is left."""
    cleaned = trimmed_lower(address)
    return F.when(cleaned != "", cleaned)


def scam_addresses(reports: DataFrame, *columns: str) -> DataFrame:
    """One row per (report, normalised listed address), each pair once; ``columns`` are carried."""
    exploded = reports.select(
        "id", *columns, F.explode(F.coalesce(F.col("addresses"), F.array())).alias("raw")
    )
    return (
        exploded.select("id", *columns, normalise_address(F.col("raw")).alias("address"))
        .where(F.col("address").isNotNull())
        .dropDuplicates(["id", "address"])
    )
