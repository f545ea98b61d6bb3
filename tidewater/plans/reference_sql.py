"""Building blocks for the DuckDB reference SQL that states what the reports return."""

from __future__ import annotations


def ratio_half_up_sql(num: str, den: str, num_scale: int, den_scale: int, places: int) -> str:
    """Exactly rounded (half away from zero) num / den to ``places`` decimals, as DOUBLE; NULL if den is 0."""
    n = f"round(({num}) * {10 ** num_scale})::HUGEINT"
    d = f"round(({den}) * {10 ** den_scale})::HUGEINT"
    shift = 10 ** (den_scale - num_scale + places)
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {shift} + abs({d})) // (2 * abs({d}))))"
    return f"CASE WHEN {d} = 0 THEN NULL ELSE {q}::DOUBLE / {10 ** places} END"


def avg_half_up_sql(expr: str, scale: int, places: int) -> str:
    """Exactly rounded (half away from zero) mean of a column holding at most ``scale`` decimals."""
    s = f"sum(round(({expr}) * {10 ** scale})::HUGEINT)"
    n = f"count({expr})::HUGEINT"
    shift = 10 ** (places - scale) if places >= scale else None
    if shift is None:
        div = 10 ** (scale - places)
        q = f"(sign({s}) * ((2 * abs({s}) + {div} * {n}) // (2 * {div} * {n})))"
    else:
        q = f"(sign({s}) * ((2 * abs({s}) * {shift} + {n}) // (2 * {n})))"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE {q}::DOUBLE / {10 ** places} END"


def round_decimal_sql(expr: str, scale: int, places: int) -> str:
    """Half-away-from-zero rounding of a value with at most ``scale`` decimals, as DOUBLE."""
    return f"round(({expr})::DECIMAL(38,{scale}), {places})::DOUBLE"
