"""Exact rates and percentages.

A ratio of two counts is rounded half away from zero from the *exact*
quotient, never from a binary double: ``23 / 160`` as a percent is 14.375,
which a double rounds to 14.37 but the exact value rounds to 14.38. The
rounding is done in integer arithmetic on ``decimal(38,0)`` values, so it is
exact for any counts a cluster can produce, and a zero divisor gives NULL
instead of an error whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _c(x: Column | str | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def rounded_ratio(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` are integer-valued columns. Returns a double holding
    the nearest binary value to the exact decimal result, or NULL when ``den``
    is 0 or NULL.
    """
    n = _c(num).cast(_INT)
    d = _c(den).cast(_INT)
    m = F.lit(scale * 10**places).cast(_INT)
    a = F.abs(n) * m * 2 + F.abs(d)
    b = F.abs(d) * 2
    k = ((a - F.pmod(a, b)) / b).cast("long")
    signed = F.when((n < 0) != (d < 0), -k).otherwise(k)
    return F.when(d != 0, signed.cast("double") / float(10**places))


def ratio(num: Column | str, den: Column | str, places: int = 4) -> Column:
    """Fraction ``num / den`` rounded half up to 4 places; NULL for a 0 divisor."""
    return rounded_ratio(num, den, places)


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """Percent ``100 * num / den`` rounded half up to 2 places; NULL for a 0 divisor."""
    return rounded_ratio(num, den, places, scale=100)


def money_ratio(amount: Column | str, den: Column | str, places: int = 2) -> Column:
    """Money ``amount / den`` as ``decimal(20,2)``, rounded half up; NULL for 0.

    ``amount`` is a ``decimal(*,2)`` sum; it is scaled to whole cents so the
    rounding is exact integer arithmetic as in :func:`rounded_ratio`.
    """
    cents = (_c(amount) * 100).cast(_INT)
    d = _c(den).cast(_INT)
    a = F.abs(cents) * 2 + F.abs(d)
    b = F.abs(d) * 2
    k = ((a - F.pmod(a, b)) / b).cast(_INT)
    signed = F.when((cents < 0) != (d < 0), -k).otherwise(k)
    return F.when(d != 0, (signed / 100).cast("decimal(20,2)"))
