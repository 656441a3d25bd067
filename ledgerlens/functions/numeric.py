"""Exact arithmetic helpers: money, ratios and half-away-from-zero rounding.

Money is summed as DECIMAL(18,2) so totals do not depend on partitioning.
Ratios of exact quantities (counts, money) are rounded on their exact value:
``p / q`` rounded half away from zero to ``d`` digits equals
``sign * ((2*|p|*10^d + |q|) div (2*|q|)) / 10^d``, evaluated on DECIMAL(38,0)
integers, so no binary floating point rounding can move a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_INT38 = "decimal(38,0)"


def money(col: Column | str) -> Column:
    """Cast an amount to DECIMAL(18,2)."""
    return _c(col).cast(MONEY)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _as_int38(col: Column, scale: int) -> Column:
    """An exact value with at most ``scale`` decimals as an integer DECIMAL(38,0)."""
    if scale:
        col = col.cast(f"decimal(38,{scale})") * F.lit(10**scale)
    return col.cast(_INT38)


def rounded_ratio(
    num: Column | str,
    den: Column | str,
    digits: int,
    *,
    scale: int = 0,
    times: int = 1,
    as_decimal: bool = False,
) -> Column:
    """``times * num / den`` rounded half away from zero, exactly.

    ``num`` and ``den`` must hold exact values with at most ``scale`` decimals
    (counts have scale 0, money scale 2). NULL when ``den`` is 0 or NULL.
    Returns DOUBLE, or DECIMAL(18, digits) when ``as_decimal``.
    """
    p = _as_int38(_c(num), scale) * F.lit(times)
    q = _as_int38(_c(den), scale)
    two_q = (F.abs(q) * F.lit(2)).cast(_INT38)
    top = (F.abs(p) * F.lit(2 * 10**digits) + F.abs(q)).cast(_INT38)
    magnitude = F.call_function("div", top, two_q)
    signed = F.when((p < 0) != (q < 0), -magnitude).otherwise(magnitude)
    if as_decimal:
        value = (signed.cast(_INT38) / F.lit(10**digits)).cast(f"decimal(18,{digits})")
    else:
        value = signed.cast("double") / F.lit(float(10**digits))
    return F.when(q != 0, value)


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round a DOUBLE half away from zero; used only for inexact inputs such as logs."""
    x = _c(col).cast("double")
    scale = float(10**digits)
    mag = F.floor(F.abs(x) * scale + F.lit(0.5)) / scale
    return F.when(x.isNull(), F.lit(None).cast("double")).when(mag == 0, F.lit(0.0)).otherwise(
        F.when(x < 0, -mag).otherwise(mag)
    )


def decimal_text(col: Column | str, digits: int) -> Column:
    """A DOUBLE rounded half away from zero, as plain text with exactly ``digits`` decimals."""
    return round_half_away(col, digits).cast(f"decimal(38,{digits})").cast("string")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded DOUBLE ratio; NULL on a zero or NULL denominator (never NaN)."""
    n = _c(num).cast("double")
    d = _c(den).cast("double")
    return F.when(d != 0, n / d)
