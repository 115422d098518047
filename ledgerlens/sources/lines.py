"""Reading export lines and typing the pieces a report needs.

Each raw table holds ``src_file``, ``line_no`` and ``line``.  A line is split exactly once; the
split array sits behind a generator, so a filter on the line's width cannot be pushed below it
and re-split the text.  The requested fields are then typed together behind a second generator,
so each regular-expression check runs once per line even when a report filters on the field.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.pieces import (
    as_bigint,
    as_timestamp,
    as_wei,
    in_timestamp_range,
    piece,
    split_pieces,
    string_piece,
)

KEEP = ("src_file", "line_no")

FieldSpec = str | tuple[str, str]


LINE_TABLE_SCHEMA = "src_file string, line_no bigint, line string"
DOC_TABLE_SCHEMA = "doc string"
TABLE_SCHEMAS = {
    "tx_lines": LINE_TABLE_SCHEMA,
    "block_lines": LINE_TABLE_SCHEMA,
    "contract_lines": LINE_TABLE_SCHEMA,
    "receipt_lines": LINE_TABLE_SCHEMA,
    "scam_json": DOC_TABLE_SCHEMA,
    "scam_filing_json": DOC_TABLE_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<root>/<name>.parquet``; the raw export tables are
    read with their fixed schema rather than the one stored in the files."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def split_lines(lines: DataFrame, keep: Iterable[str] = KEEP) -> DataFrame:
    """``keep`` columns plus ``pieces``, the line split at every comma, computed once per line.

    Lines that were split before (a staged table that already has ``pieces``) are passed through.
    A missing (NULL) line splits like an empty one, into a single empty piece, so it is rejected
    for its width rather than lost.
    """
    if "pieces" in lines.columns:
        return lines.select(*keep, "pieces")
    text = F.coalesce(F.col("line"), F.lit(""))
    return lines.select(*keep, F.explode(F.array(split_pieces(text))).alias("pieces"))


def typed_piece(pieces: Column, index: int, kind: str) -> Column:
    """Piece ``index`` read as ``kind``: string, raw, bigint, wei or timestamp."""
    text = piece(pieces, index)
    if kind == "string":
        return string_piece(text)
    if kind == "raw":
        return text
    if kind == "bigint":
        return as_bigint(text)
    if kind == "wei":
        return as_wei(text)
    if kind == "timestamp":
        return as_timestamp(text)
    raise ValueError(f"unknown field kind {kind!r}")


def is_typed(table: DataFrame) -> bool:
    """Whether ``table`` is an already typed export table rather than raw or split lines."""
    return "line" not in table.columns and "pieces" not in table.columns


def typed_table_fields(
    table: DataFrame, layout: list[tuple[str, str]], fields: Sequence[FieldSpec], width: int | None, keep: Iterable[str]
) -> DataFrame:
    """The requested fields from a typed table written by the ingest jobs.

    A typed table holds exactly the non-header lines of the export's full width, with strings
    NULL when empty and integers NULL when malformed, so each field kind maps onto its column:
    ``raw`` restores an empty piece as empty text (for an integer field it is the value's text,
    enough to tell a data line from a header) and ``timestamp`` applies the range check.
    """
    full = len(layout)
    if width != full:
        raise ValueError(f"a typed table holds only lines of {full} pieces; read the raw lines instead")
    outputs: list[Column] = []
    for spec in fields:
        name, kind = (spec, None) if isinstance(spec, str) else spec
        alias, _, source = name.partition("=")
        source = source or alias
        index = schemas.field_index(layout, source)
        stored = layout[index][1]
        kind = kind or stored
        col = F.col(source)
        if kind == "raw":
            col = F.coalesce(col.cast("string"), F.lit(""))
        elif kind == "timestamp":
            col = in_timestamp_range(col)
        elif kind != stored:
            raise ValueError(f"field {source} is stored as {stored}, not {kind}")
        outputs.append(col.alias(alias))
    return table.select(*keep, *outputs)


def export_fields(
    lines: DataFrame,
    layout: list[tuple[str, str]],
    fields: Sequence[FieldSpec],
    width: int | None,
    keep: Iterable[str] = (),
    with_width: bool = False,
) -> DataFrame:
    """Typed fields of the lines of one export.

    ``fields`` are field names, typed by the layout, or ``(name, kind)`` pairs that override the
    kind (``timestamp`` for a range-checked epoch second, ``raw`` for the untouched piece).  A pair
    whose name is ``alias=field`` types field ``field`` under the name ``alias``.  With ``width``
    only lines of exactly that many pieces are kept; ``with_width`` adds the piece count.

    ``lines`` may also be a typed table written by the ingest jobs, so reports over full-width
    lines can run from typed Parquet without parsing text again.
    """
    keep = tuple(keep)
    if is_typed(lines) and not with_width:
        return typed_table_fields(lines, layout, fields, width, keep)
    split = split_lines(lines, keep)
    if width is not None:
        split = split.where(F.size("pieces") == width)
    exprs: list[Column] = []
    outputs: list[Column] = []
    if with_width:
        exprs.append(F.size("pieces").alias("width"))
        outputs.append(F.col("width"))
    for spec in fields:
        name, kind = (spec, None) if isinstance(spec, str) else spec
        alias, _, source = name.partition("=")
        source = source or alias
        index = schemas.field_index(layout, source)
        kind = kind or layout[index][1]
        if kind == "timestamp":
            exprs.append(typed_piece(F.col("pieces"), index, "bigint").alias(alias))
            outputs.append(in_timestamp_range(F.col(alias)).alias(alias))
        else:
            exprs.append(typed_piece(F.col("pieces"), index, kind).alias(alias))
            outputs.append(F.col(alias))
    typed = split.select(*keep, F.inline(F.array(F.struct(*exprs))))
    return typed.select(*keep, *outputs)


def transaction_fields(
    lines: DataFrame, fields: Sequence[FieldSpec], keep: Iterable[str] = (), width: int | None = schemas.TRANSACTION_WIDTH, with_width: bool = False
) -> DataFrame:
    """Typed fields of transaction lines, by default only those with exactly 15 pieces."""
    return export_fields(lines, schemas.TRANSACTION_FIELDS, fields, width, keep, with_width)


def block_fields(
    lines: DataFrame, fields: Sequence[FieldSpec], keep: Iterable[str] = (), width: int | None = schemas.BLOCK_WIDTH, with_width: bool = False
) -> DataFrame:
    """Typed fields of block lines, by default only those with exactly 19 pieces."""
    return export_fields(lines, schemas.BLOCK_FIELDS, fields, width, keep, with_width)
