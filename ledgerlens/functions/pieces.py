"""Turning comma pieces of an export line into typed values.

A line's pieces are its text split at every comma, double quotes ignored and empty pieces kept;
this is how every report decides a line's width.  An integer piece is an optional sign and ASCII
digits once white space is trimmed from both ends.  Anything else, such as ``1.5e+21``, a date or
an empty piece, is not an integer, even where Spark's own cast would accept it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest accepted epoch second: 9999-12-31 23:59:59 UTC.
MAX_TIMESTAMP = 253402300799

_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"


def split_pieces(line: Column | str) -> Column:
    """All comma-separated pieces of a line, quotes ignored, trailing empty pieces kept."""
    return F.split(line, ",", -1)


def piece(pieces: Column | str, index: int) -> Column:
    """Piece ``index`` (zero-based), NULL when the line is shorter."""
    return F.get(pieces, index)


def string_piece(text: Column) -> Column:
    """A piece as given, with an empty piece read as NULL."""
    return F.when(text != "", text)


def integer_text(text: Column) -> Column:
    """The sign and digits of an integer piece; empty when the piece is not an integer.

    An empty result casts to NULL, so the casts below need no second look at the match.
    """
    return F.regexp_extract(text, _INTEGER, 1)


def as_bigint(text: Column) -> Column:
    """An integer piece as bigint; NULL when not an integer or outside 64 bits."""
    return integer_text(text).try_cast("bigint")


def as_wei(text: Column) -> Column:
    """An integer piece of at most 38 digits as exact ``decimal(38,0)``; NULL otherwise."""
    return integer_text(text).try_cast("decimal(38,0)")


def in_timestamp_range(seconds: Column) -> Column:
    """Epoch seconds kept only when in 0..9999-12-31."""
    return F.when((seconds >= 0) & (seconds <= MAX_TIMESTAMP), seconds)


def as_timestamp(text: Column) -> Column:
    """An integer piece read as epoch seconds in 0..9999-12-31; NULL otherwise."""
    return in_timestamp_range(as_bigint(text))
