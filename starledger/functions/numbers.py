"""Numeric column expressions: safe ratios, growth rates and display labels.

Ratios are doubles and null on a zero or missing denominator, never infinite
or NaN. Money stays decimal until it is divided. Labels round half to even,
as Python's format specifications do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den)


def growth(current: Column | str, previous: Column | str) -> Column:
    """current / previous - 1 as a double; null when previous is 0 or null."""
    return ratio(current, previous) - F.lit(1.0)


def change_rate(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous as a double; null when previous is 0 or null."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return F.when(prev != 0, (cur - prev) / prev)


def money_label(value: Column | str) -> Column:
    """'$1,234,568': whole units, comma thousands separators, half to even."""
    return F.concat(F.lit("$"), F.format_number(F.bround(_col(value), 0), 0))


def millions_label(value: Column | str) -> Column:
    """'$1.23M': millions with two decimals, half to even, of a decimal value."""
    millions = _col(value).cast("decimal(31,4)") * F.lit("0.000001").cast("decimal(6,6)")
    return F.concat(F.lit("$"), F.bround(millions, 2).cast("decimal(38,2)").cast("string"), F.lit("M"))


def percent_label(fraction: Column | str, decimals: int) -> Column:
    """fraction * 100 with ``decimals`` places and a '%' sign, half to even."""
    pct = F.bround(_col(fraction).cast("double") * 100.0, decimals)
    return F.when(pct.isNotNull(), F.concat(F.format_string(f"%.{decimals}f", pct), F.lit("%")))


def signed_percent_label(fraction: Column | str, decimals: int = 1) -> Column:
    """'+3.7%' or '-3.7%'; null when the fraction is null. Zero counts as '+'."""
    frac = _col(fraction).cast("double")
    sign = F.when(frac >= 0, F.lit("+")).otherwise(F.lit("-"))
    return F.when(frac.isNotNull(), F.concat(sign, percent_label(F.abs(frac), decimals)))
