"""Date column expressions: calendar parts, labels and week numberings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def quarter_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "quarter")


def year_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "year")


def days_in_month(d: Column | str) -> Column:
    return F.dayofmonth(F.last_day(_col(d)))


def day_of_week_monday(d: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(d)) + 1).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO 8601 week number (2022-01-01 is week 52 of 2021)."""
    return F.weekofyear(_col(d)).cast("int")


def week_of_year_jan1(d: Column | str) -> Column:
    """Weeks start on Monday and 1 January is always in week 1."""
    d = _col(d)
    first_weekday = F.weekday(F.trunc(d, "year"))  # 0 = Monday
    return (F.floor((F.dayofyear(d) + first_weekday - 1) / 7) + 1).cast("int")


def year_month_label(d: Column | str) -> Column:
    """'2022-01'."""
    return F.date_format(_col(d), "yyyy-MM")


def calendar_attributes(d: Column | str) -> dict[str, Column]:
    """Every attribute of a calendar row, keyed by its column name."""
    d = _col(d)
    year = F.year(d).cast("int")
    quarter = F.quarter(d).cast("int")
    month = F.month(d).cast("int")
    return {
        "year": year,
        "quarter": F.concat(F.lit("Q"), quarter.cast("string")),
        "month_number": month,
        "month_name": F.date_format(d, "MMMM"),
        "month_short": F.date_format(d, "MMM"),
        "year_month": year_month_label(d),
        "day": F.dayofmonth(d).cast("int"),
        "iso_week": iso_week(d),
        "week_of_year": week_of_year_jan1(d),
        "year_quarter": F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string")),
        "year_month_sort": (year * 100 + month).cast("int"),
        "day_name": F.date_format(d, "EEE"),
        "day_of_week": day_of_week_monday(d),
    }


def prior_year_date(d: Column | str) -> Column:
    """The same date a year earlier, month ends mapped to month ends.

    29 February maps to 28 February; the last day of a month maps to the
    last day of that month a year earlier (28 February 2025 to 29 February
    2024).
    """
    d = _col(d)
    shifted = F.add_months(d, -12)
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)
