"""Exact decimal arithmetic helpers.

Spark caps a decimal quotient at 6 fractional digits once precision runs out,
so ``round(a / b, 2)`` can round twice. These helpers keep the quotient of
integers exact and round half up (away from zero) once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT = "decimal(38,0)"


def int_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative integral ``a`` and positive ``b``, as ``decimal(38,0)``."""
    a = a.cast(INT)
    b = b.cast(INT)
    return ((a - F.pmod(a, b)) / b).cast(INT)


def scale_down(units: Column, scale: int) -> Column:
    """``units * 10^-scale`` as ``decimal(38, scale)``, exactly."""
    if scale == 0:
        return units.cast(INT)
    step = F.lit("0." + "0" * (scale - 1) + "1").cast(f"decimal({scale},{scale})")
    return (units.cast(INT) * step).cast(f"decimal(38,{scale})")


def round_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals; null when ``den`` is 0 or null.

    ``num`` and ``den`` must be integral (any sign of ``num``).
    """
    n = num.cast(INT)
    d = den.cast(INT)
    factor = F.lit(10 ** scale).cast(INT)
    mag = int_div(F.abs(n) * factor * 2 + d, d * 2)
    signed = F.when(n < 0, -mag).otherwise(mag)
    return F.when(d != 0, scale_down(signed, scale))


def to_units(dec: Column, scale: int) -> Column:
    """A decimal with at most ``scale`` decimals as an integer count of ``10^-scale`` units."""
    return (dec * F.lit(10 ** scale).cast(INT)).cast(INT)


def charge(base: Column, excess_mb: Column, rate: Column) -> Column:
    """``base + excess_mb * rate`` rounded half up to 4 decimals, exactly.

    Operands are narrowed (20 digits with 10 decimals for megabytes, 14 with 4
    for the rate, 20 with 4 for the base) so the product keeps all 14
    decimals and the sum stays within 38 digits; the only rounding is the last.
    """
    product = excess_mb.cast("decimal(20,10)") * rate.cast("decimal(14,4)")
    return F.round(base.cast("decimal(20,4)") + product, 4).cast("decimal(38,4)")
