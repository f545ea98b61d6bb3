"""Text column expressions used by the cleaning and lookup jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_leading_equals_int(c: Column | str) -> Column:
    """Whole number from text such as ``'= 45.0'``, ``'=45.0'`` or ``'45'``.

    One leading ``=`` becomes a space, the rest is read as a decimal number
    (surrounding spaces allowed) and truncated toward zero.  Empty or
    non-numeric text gives NULL instead of failing the job under ANSI mode.
    """
    text = F.regexp_replace(col_of(c), r"^=", " ")
    is_number = F.trim(text).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    number = F.when(is_number, F.trim(text).try_cast("double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) < F.lit(2147483648.0))
    return F.when(finite, number.cast("int"))


def space_token_count(c: Column | str) -> Column:
    """Number of pieces when the text is split on single spaces.

    ``''`` gives 1 and two adjacent spaces add an empty piece; NULL stays NULL.
    """
    c = col_of(c)
    return F.when(c.isNotNull(), F.size(F.split(c, " ", -1)))


def split_part_or_null(c: Column | str, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) piece of ``c`` split on the literal ``sep``; NULL if absent."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.get(F.split(col_of(c), pattern, -1), index)


def word_tokens(c: Column | str) -> Column:
    """Distinct lower-case tokens of a text split on commas and white space."""
    pieces = F.split(F.lower(col_of(c)), r"[,\s]+", -1)
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))
