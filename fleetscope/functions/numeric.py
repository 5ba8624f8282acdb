"""Exact integer and decimal arithmetic as ``Column`` builders.

Monitor counters are 64-bit integers. Reports divide them as integers (truncating
toward zero) or as decimals truncated to a fixed scale. Spark's ``/`` is real
division and decimal casts round, so these helpers widen operands to
``decimal(38,0)`` (no overflow even near 2^63 - 1) and truncate explicitly.
A zero or null divisor gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wide(c) -> Column:
    """Widen an integer column so that products and sums cannot overflow."""
    return col(c).cast(WIDE)


def idiv(num, den) -> Column:
    """Integer division truncating toward zero; null when ``den`` is 0 or null.

    Operands are widened first, so ``a * 100`` style numerators never overflow; the
    quotient is returned as ``bigint``.
    """
    n, d = wide(num), wide(den)
    return F.when(d != 0, F.call_function("div", n, d))


def trunc_div(num, den, scale: int, precision: int = 38) -> Column:
    """``num / den`` truncated toward zero to ``scale`` decimals, as ``decimal(precision, scale)``.

    Computed without rounding: quotient and remainder are taken separately, and the
    remainder's first ``scale`` digits come from one more integer division. Null when
    ``den`` is 0 or either operand is null.
    """
    n, d = wide(num), wide(den)
    q = F.call_function("div", n, d)
    r = n - wide(q) * d
    frac = F.call_function("div", r * F.lit(10 ** scale).cast(WIDE), d)
    target = f"decimal({precision},{scale})"
    value = q.cast(target) + (frac.cast(WIDE) / F.lit(10 ** scale).cast(WIDE)).cast(target)
    return F.when(d != 0, value.cast(target))


def wide_sum(*cols) -> Column:
    """Sum of several integer columns, widened so that it cannot overflow."""
    total = wide(cols[0])
    for c in cols[1:]:
        total = total + wide(c)
    return total


def real_div(num, den) -> Column:
    """Real-valued division; null when ``den`` is 0 or null."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d != 0, n / d)
