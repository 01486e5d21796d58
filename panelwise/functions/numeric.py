"""Exact decimal arithmetic with half-away-from-zero rounding, as Spark expressions.

Spark's ``avg`` over a decimal keeps only four extra places and its decimal
division keeps six, so ``round(avg(x), 2)`` can round twice and land on the
wrong cent once groups grow large.  These helpers work on the *unscaled*
integers instead (cents, whole crowns, ...) and round once with
``(2|n| + |d|) div (2|d|)``, which is exact for any group size.  Everything is
a built-in Catalyst expression, so it stays inside whole-stage codegen.

Conventions: a value of ``DECIMAL(p, s)`` is the integer ``unscaled(x, s)``
times ``10^-s``.  Integer-valued intermediates are ``DECIMAL(38, 0)`` so sums
never overflow a ``long``; only final quotients, which are small, become
``long``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(c: Column | str, scale: int) -> Column:
    """The integer ``c * 10^scale`` as ``DECIMAL(38,0)``; exact when ``c`` has at most ``scale`` places."""
    c = _col(c)
    if scale:
        c = c * F.lit(10 ** scale)
    return c.cast("decimal(38,0)")


def half_up_div(num: Column, den: Column) -> Column:
    """``num / den`` for integer-valued columns, rounded half away from zero, as ``long``.

    NULL when either side is NULL or ``den`` is 0, with no error under ANSI mode.
    The quotient must fit a ``long``; means and ratios of money always do.
    """
    safe_den = F.when(den != 0, F.abs(den)).cast("decimal(38,0)")
    q = F.call_function("div", (F.abs(num) * 2 + safe_den).cast("decimal(38,0)"), safe_den * 2)
    negative = (num < 0) != (den < 0)
    return F.when(negative, -q).otherwise(q)


def scale_back(q: Column, scale: int, precision: int = 18) -> Column:
    """The integer ``q`` times ``10^-scale`` as ``DECIMAL(precision, scale)``, exactly."""
    d = q.cast(f"decimal({precision},0)")
    if scale:
        d = d * F.lit(Decimal(1).scaleb(-scale))
    return d.cast(f"decimal({precision},{scale})")


def to_double(q: Column, scale: int) -> Column:
    """The integer ``q`` times ``10^-scale`` as the nearest ``double``."""
    return q.cast("double") / F.lit(float(10 ** scale))


def mean_decimal(total: Column | str, count: Column | str, in_scale: int, out_scale: int,
                 precision: int = 18) -> Column:
    """Exact mean ``total / count`` rounded half away from zero to ``out_scale`` places.

    ``total`` is a decimal sum with ``in_scale`` places and ``count`` the number of
    summed values; the result is ``DECIMAL(precision, out_scale)``, NULL when ``count`` is 0.
    """
    n = unscaled(total, in_scale)
    d = _col(count).cast("decimal(38,0)")
    shift = in_scale - out_scale
    if shift > 0:
        d = d * F.lit(10 ** shift)
    elif shift < 0:
        n = n * F.lit(10 ** -shift)
    return scale_back(half_up_div(n, d), out_scale, precision)


def ratio_units(a: Column | str, b: Column | str, scale: int, in_scale: int = 2) -> Column:
    """``a / b`` in units of ``10^-scale``, rounded half away from zero, as ``long``.

    ``a`` and ``b`` are decimals with at most ``in_scale`` places.  NULL when either is
    NULL or ``b`` is 0.
    """
    num = unscaled(a, in_scale)
    if scale:
        num = num * F.lit(10 ** scale)
    return half_up_div(num.cast("decimal(38,0)"), unscaled(b, in_scale))


RATIO_SCALE = 12


def fine_ratio(a: Column | str, b: Column | str, in_scale: int = 2) -> Column:
    """``a / b`` at 12 places as an integer ``DECIMAL(38,0)``, for exact order-free means of ratios.

    Summing these integers is associative, so a mean of ratios does not depend on
    partitioning or on the order rows arrive in.
    """
    return ratio_units(a, b, RATIO_SCALE, in_scale).cast("decimal(38,0)")


def mean_fine_ratio_pct(total: Column | str, count: Column | str, places: int) -> Column:
    """Mean of :func:`fine_ratio` values times 100, rounded to ``places`` places, as ``double``."""
    # value = total / count * 10^-12 * 100; in units of 10^-places that is
    # total / (count * 10^(12 - 2 - places)).
    den = _col(count).cast("decimal(38,0)") * F.lit(10 ** (RATIO_SCALE - 2 - places))
    return to_double(half_up_div(_col(total).cast("decimal(38,0)"), den), places)
