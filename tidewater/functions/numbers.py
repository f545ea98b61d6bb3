"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_ratio_half_up(num: str, num_scale: int, den: str, den_scale: int, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly; NULL when den is 0 or NULL.

    Spark's decimal division rounds its quotient to a limited scale before a
    second ``round`` would, which can move a last digit.  Working on the
    unscaled integers gives the exactly rounded value:
    ``q = round(n * 10^(den_scale - num_scale + scale) / d)``, then
    ``q * 10^-scale``.  The remainder is taken off before dividing, so that the
    quotient is whole and stays a decimal; ``div`` would return a long, which
    amounts of a hundred thousand million do not fit at 8 places.  ``num`` and
    ``den`` are column names.
    """
    n = f"CAST(`{num}` * {10 ** num_scale} AS DECIMAL(38,0))"
    d = f"CAST(`{den}` * {10 ** den_scale} AS DECIMAL(38,0))"
    shift = 10 ** (den_scale - num_scale + scale)
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    twice = f"CAST(2 * abs({n}) * {shift} + abs({d}) AS DECIMAL(38,0))"
    by = f"CAST(2 * abs({d}) AS DECIMAL(38,0))"
    q = f"({sign} * (({twice} - {twice} % {by}) / {by}))"
    unit = f"CAST('{1 / 10 ** scale:.{scale}f}' AS DECIMAL({scale + 1},{scale}))"
    return F.expr(f"CASE WHEN {d} = 0 THEN NULL ELSE CAST({q} AS DECIMAL({36 - scale},0)) * {unit} END")


def ratio_half_up(num: str, num_scale: int, den: str, den_scale: int, places: int) -> Column:
    """``num / den`` exactly rounded half away from zero, as a double."""
    return decimal_ratio_half_up(num, num_scale, den, den_scale, places).cast("double")


def avg_half_up(c: Column, scale: int, places: int) -> Column:
    """Mean of a column with at most ``scale`` decimals, rounded half away from zero, as a double.

    The sum is exact and is divided once, in whole numbers: neither binary
    fractions nor a first rounding of the mean can move its last digit.
    """
    units = (F.sum(c.cast(f"decimal(18,{scale})")) * F.lit(10**scale)).cast("decimal(30,0)")
    n = F.count(c).cast("decimal(20,0)")
    twice = F.abs(units) * F.lit(2 * 10**places) + n * F.lit(10**scale)
    rounded = F.call_function("div", twice.cast("decimal(38,0)"), (n * F.lit(2 * 10**scale)).cast("decimal(38,0)"))
    return F.when(n > 0, F.signum(units.cast("double")) * rounded / F.lit(float(10**places)))


def round_half_up(c: Column, scale: int, places: int) -> Column:
    """A value with at most ``scale`` decimals rounded half away from zero, as a double."""
    return F.round(c.cast(f"decimal(38,{scale})"), places).cast("double")
