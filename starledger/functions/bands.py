"""Classification expressions: population tiers, margin bands, budget status,
growth arrows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions.numbers import percent_label

# Dashboard colours: good / up, caution, bad / down.
GOOD_COLOUR = "#1D9A8A"
CAUTION_COLOUR = "#F2A541"
BAD_COLOUR = "#E4572E"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def population_tier(population: Column | str) -> Column:
    """'Large (500K+)' from 500,000, 'Mid (150-500K)' from 150,000, else small."""
    p = _col(population)
    return (
        F.when(p >= 500000, F.lit("Large (500K+)"))
        .when(p >= 150000, F.lit("Mid (150-500K)"))
        .when(p.isNotNull(), F.lit("Small (<150K)"))
    )


def margin_band(profit: Column | str, sales: Column | str) -> Column:
    """'good' from 40% margin, 'caution' from 25%, else 'bad'.

    Compared by multiplication in decimal, so a margin of exactly 40% is good.
    A zero or missing sales figure is bad.
    """
    p, s = _col(profit), _col(sales)
    valid = s.isNotNull() & (s != 0) & p.isNotNull()
    return (
        F.when(valid & (p >= s * F.lit(0.40).cast("decimal(3,2)")), F.lit("good"))
        .when(valid & (p >= s * F.lit(0.25).cast("decimal(3,2)")), F.lit("caution"))
        .otherwise(F.lit("bad"))
    )


def band_colour(band: Column | str) -> Column:
    b = _col(band)
    return (
        F.when(b == "good", F.lit(GOOD_COLOUR))
        .when(b == "caution", F.lit(CAUTION_COLOUR))
        .otherwise(F.lit(BAD_COLOUR))
    )


def budget_status(budget: Column | str, actual: Column | str) -> Column:
    """First match: 'No budget', 'Met / Exceeded' from the whole budget on,
    'Near target' from nine tenths, else 'Missed'. Decimals compare exactly."""
    b, a = _col(budget), _col(actual)
    return (
        F.when(b.isNull() | (b == 0), F.lit("No budget"))
        .when(a >= b, F.lit("Met / Exceeded"))
        .when(a * 10 >= b * 9, F.lit("Near target"))
        .otherwise(F.lit("Missed"))
    )


def growth_is_up(growth: Column | str) -> Column:
    """Up when growth >= 0 or unknown (unknown counts as zero)."""
    return F.coalesce(_col(growth), F.lit(0.0)) >= 0


def growth_arrow_label(growth: Column | str) -> Column:
    """'▲ 3.7%' or '▼ 12.5%', the absolute growth to one decimal."""
    g = F.coalesce(_col(growth).cast("double"), F.lit(0.0))
    arrow = F.when(growth_is_up(growth), F.lit("▲ ")).otherwise(F.lit("▼ "))
    return F.concat(arrow, percent_label(F.abs(g), 1))


def growth_colour(growth: Column | str) -> Column:
    return F.when(growth_is_up(growth), F.lit(GOOD_COLOUR)).otherwise(F.lit(BAD_COLOUR))
