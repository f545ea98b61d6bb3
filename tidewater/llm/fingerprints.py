"""Document fingerprints by winnowing, as plain column expressions.

A text is cut into units (words, long ones in pieces; single characters in
scripts that put no blanks between words), every run of
``GRAM`` units is hashed, and of every ``WINDOW`` neighbouring hashes the
smallest is marked, the rightmost one on ties.  Two texts that share a run of
``GRAM + WINDOW - 1`` units therefore share a mark (``guaranteed_units``).
Marks keep their position, so a match can be located in both texts.

Everything is built from Spark's own functions: nothing leaves the JVM, and a
fingerprint can be selected, joined or filtered like any other column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 8
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
UNIT = rf"[{_UNSPACED}]|[^\x20\x09-\x0D{_UNSPACED}]{{1,16}}"
_HASH_BITS = 32


def guaranteed_units(gram: int = GRAM, window: int = WINDOW) -> int:
    """Length of a shared run, in units, that is certain to leave a common mark."""
    return gram + window - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def _smaller_of_neighbours(values: Column, step: int) -> Column:
    return F.transform(values, lambda x, i: F.least(x, F.get(values, i + F.lit(step))))


def marks(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Marks of a text, in its order, as 64-bit numbers: hash in the upper half, position counted from the end in the lower.

    ``window`` must be a power of two.  A null or blank text has no marks; one
    of fewer than ``gram`` units has a single mark for all of them.  Equal texts
    have equal marks.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")

    def grams(units: Column) -> Column:
        last = F.greatest(F.size(units) - F.lit(gram), F.lit(0))
        places = F.when(F.size(units) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        # Smaller numbers win below, so a later position must give the smaller lower half.
        return F.transform(
            places,
            lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(*[F.get(units, i + F.lit(j)) for j in range(gram)]), 64 - _HASH_BITS + 1), 32)
            + (F.lit(2**31 - 1) - i).cast("long"),
        )

    def winnowed(hashes: Column, step: int = 1) -> Column:
        if step == window:
            # The last windows reach past the end and repeat minima that an earlier one has already marked.
            return F.array_distinct(F.slice(hashes, 1, F.greatest(F.size(hashes) - F.lit(window - 1), F.lit(1))))
        return _with(_smaller_of_neighbours(hashes, step), lambda smaller: winnowed(smaller, step * 2))

    units = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), lambda u: F.xxhash64(u))
    return _with(_with(units, grams), winnowed)


def mark_hashes(marked: Column) -> Column:
    """Distinct hashes of the marks, without positions."""
    return F.array_distinct(F.transform(marked, lambda m: F.shiftright(m, 32)))


def mark_positions(marked: Column) -> Column:
    """Unit position (from 0) of each mark."""
    return F.transform(marked, lambda m: F.lit(2**31 - 1).cast("long") - m.bitwiseAND(F.lit(2**32 - 1)))


def fingerprint_text(hashes: Column) -> Column:
    """The hashes as one text of eight hexadecimal digits each; empty for a text without marks."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Shared part of two hash sets, 0 to 1; two sets without marks are alike."""
    shared = F.size(F.array_intersect(left, right))
    return _with(
        shared,
        lambda n: F.when(F.size(left) + F.size(right) == 0, F.lit(1.0)).otherwise(n / (F.size(left) + F.size(right) - n)),
    )
