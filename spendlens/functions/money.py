"""Exact money arithmetic.

Amounts are ``DECIMAL(18,2)`` and sums stay decimal, so totals are exact.
Rounding is half up (ties away from zero), applied to the exact value, and
results turn into doubles only at the very end of a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(col: Column | str, scale: int = 2) -> Column:
    """Round a decimal half up to ``scale`` places (exact for decimal input)."""
    return F.round(_col(col), scale)


def to_double(col: Column | str) -> Column:
    return _col(col).cast("double")


def exact_percent(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half up to ``scale`` places, as a double.

    Both inputs are decimals with equal scale.  The quotient is formed with
    integer division on ``(2 * 100 * 10^scale * |part| + |whole|) div (2 * |whole|)``
    so no intermediate rounding can move a value across a rounding tie.
    NULL when either input is NULL or ``whole`` is zero.
    """
    p, w = _col(part), _col(whole)
    factor = 2 * 100 * 10 ** scale
    numerator = F.abs(p) * F.lit(factor) + F.abs(w)
    quotient = F.call_function("div", numerator, F.abs(w) * F.lit(2))
    signed = F.when((p < 0) != (w < 0), -quotient).otherwise(quotient)
    return F.when(w.isNull() | (w == 0) | p.isNull(), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(10 ** scale)))


def abs_floor(col: Column | str, eps: float = 1e-8) -> Column:
    """``max(|x|, eps)``; a safe denominator for percentage errors."""
    return F.greatest(F.abs(_col(col)), F.lit(eps))


def mean_of_present(*cols: Column | str) -> Column:
    """Mean of the non-NULL values among ``cols``; NULL when all are NULL."""
    cs = [_col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs[1:]), F.coalesce(cs[0], F.lit(0.0)))
    count = sum((c.isNotNull().cast("int") for c in cs[1:]), cs[0].isNotNull().cast("int"))
    return F.when(count > 0, total / count)
