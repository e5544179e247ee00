"""Time-based measures: calendar spines, running and to-date totals, moving
averages, spikes and prior-year comparisons.

Every window here runs on daily or monthly totals, never on the fact, so the
rows it orders are bounded by the calendar (a few thousand days), whatever
the sales volume. To-date windows are partitioned by year or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.dates import prior_year_date
from starledger.functions.numbers import ratio
from starledger.operators.aggregates import daily_totals


def date_bounds(sales: DataFrame, date_col: str = "order_date") -> DataFrame:
    """One row: first = 1 January of the first sale's year, last = latest sale."""
    return sales.agg(
        F.trunc(F.min(date_col), "year").alias("first"),
        F.max(date_col).alias("last"),
    )


def calendar_spine(bounds: DataFrame, name: str = "date") -> DataFrame:
    """One row per day from ``first`` to ``last`` of a one-row bounds frame.

    No rows when the bounds are null (no sales).
    """
    return bounds.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias(name)
    )


def sales_on_calendar(sales: DataFrame) -> DataFrame:
    """(date, daily_sales) for every calendar day, 0 on days without sales."""
    days = calendar_spine(date_bounds(sales))
    daily = daily_totals(sales).withColumnRenamed("order_date", "date")
    return days.join(daily, "date", "left").select(
        "date", F.coalesce("daily_sales", F.lit(0).cast("decimal(38,4)")).alias("daily_sales")
    )


def to_date_totals(sales: DataFrame) -> DataFrame:
    """Daily sales with month-to-date and year-to-date totals on the calendar."""
    cal = sales_on_calendar(sales)
    by_month = Window.partitionBy(F.trunc("date", "month")).orderBy("date")
    by_year = Window.partitionBy(F.year("date")).orderBy("date")
    frame = (Window.unboundedPreceding, Window.currentRow)
    return cal.select(
        "date",
        "daily_sales",
        F.sum("daily_sales").over(by_month.rowsBetween(*frame)).cast("decimal(38,4)").alias("mtd_sales"),
        F.sum("daily_sales").over(by_year.rowsBetween(*frame)).cast("decimal(38,4)").alias("ytd_sales"),
    )


def ytd_against_prior(sales: DataFrame) -> DataFrame:
    """Year to date on each day against year to date on the same date a year
    earlier (29 February to 28 February, month end to month end)."""
    ytd = to_date_totals(sales).select("date", "ytd_sales")
    prior = ytd.select(F.col("date").alias("prior_date"), F.col("ytd_sales").alias("prior_ytd_sales"))
    return (
        ytd.withColumn("prior_date", prior_year_date("date"))
        .join(prior, "prior_date", "left")
        .select(
            "date",
            "ytd_sales",
            "prior_ytd_sales",
            (ratio("ytd_sales", "prior_ytd_sales") - F.lit(1.0)).alias("growth"),
        )
    )


def running_total(sales: DataFrame) -> DataFrame:
    """Cumulative sales from the first sale day, one row per day with sales."""
    daily = daily_totals(sales)
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "order_date", "daily_sales", F.sum("daily_sales").over(w).cast("decimal(38,4)").alias("running_total")
    )


def moving_avg_rows(series: DataFrame, order_col: str, value: str, points: int, name: str) -> DataFrame:
    """Mean of this and the ``points - 1`` preceding rows; null until the frame is full."""
    w = Window.orderBy(order_col).rowsBetween(-(points - 1), Window.currentRow)
    return series.withColumn(
        name,
        F.when(F.count(F.lit(1)).over(w) == points, F.avg(F.col(value).cast("double")).over(w)),
    )


def moving_avg_calendar_days(sales: DataFrame, days: int = 30) -> DataFrame:
    """(date, ma) for calendar days whose last ``days`` days hold any sales:
    the mean of the daily totals of days with sales in that window."""
    cal = calendar_spine(date_bounds(sales))
    daily = daily_totals(sales).withColumnRenamed("order_date", "date")
    w = Window.orderBy("date").rowsBetween(-(days - 1), Window.currentRow)
    return (
        cal.join(daily, "date", "left")
        .select("date", F.avg(F.col("daily_sales").cast("double")).over(w).alias("ma30"))
        .where(F.col("ma30").isNotNull())
    )


def moving_daily_avg_months(sales: DataFrame, months: int = 3) -> DataFrame:
    """(month_start, daily_avg) per calendar month: the mean daily total of the
    days with sales between (E + 1 day) - ``months`` months and E, where E is
    the month's last day or the latest sale if earlier.

    Each day can only fall in the windows of its own month and the next
    ``months`` months, so days are fanned out to those candidates and matched
    by an equi-join on month instead of a range join.
    """
    bounds = date_bounds(sales)
    daily = daily_totals(sales)
    month_starts = bounds.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", F.trunc("last", "month"), F.expr("interval 1 month"))).alias("month_start"),
        "last",
    )
    windows = month_starts.select(
        "month_start",
        F.least(F.last_day("month_start"), F.col("last")).alias("_end"),
    ).withColumn("_start", F.add_months(F.date_add("_end", 1), -months))
    candidates = daily.select(
        "order_date",
        "daily_sales",
        F.explode(F.sequence(F.lit(0), F.lit(months))).alias("_k"),
    ).select(
        "order_date",
        "daily_sales",
        F.add_months(F.trunc("order_date", "month"), F.col("_k")).alias("month_start"),
    )
    return (
        windows.join(candidates, "month_start")
        .where((F.col("order_date") >= F.col("_start")) & (F.col("order_date") <= F.col("_end")))
        .groupBy("month_start")
        .agg(F.avg(F.col("daily_sales").cast("double")).alias("daily_avg_3m"))
    )


def spike_flags(sales: DataFrame) -> DataFrame:
    """Days with sales and whether each sold strictly more than twice the
    mean daily total, compared exactly (day x days > 2 x total)."""
    daily = daily_totals(sales)
    stats = daily.agg(F.sum("daily_sales").alias("_total"), F.count(F.lit(1)).alias("_days"))
    return daily.crossJoin(F.broadcast(stats)).select(
        "order_date",
        "daily_sales",
        (F.col("daily_sales") * F.col("_days") > F.col("_total") * 2).alias("is_spike"),
    )


def prior_year_months(sales: DataFrame) -> DataFrame:
    """Monthly sales next to the same month a year earlier.

    The month of the latest sale L is partial, so its prior-year month only
    counts days up to L's day of month. Every calendar month from the first
    January to L's month has a row.
    """
    bounds = date_bounds(sales)
    months = bounds.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", F.trunc("last", "month"), F.expr("interval 1 month"))).alias("m")
    )
    current = sales.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("current_sales")
    )
    shifted = (
        sales.crossJoin(F.broadcast(bounds.select("last")))
        .select(
            F.add_months(F.trunc("order_date", "month"), 12).alias("m"),
            "line_sales",
            "order_date",
            "last",
        )
        .where(
            (F.col("m") != F.trunc("last", "month"))
            | (F.dayofmonth("order_date") <= F.dayofmonth("last"))
        )
        .groupBy("m")
        .agg(F.sum("line_sales").cast("decimal(38,4)").alias("prior_sales"))
    )
    growth_abs = (F.coalesce("current_sales", F.lit(0).cast("decimal(38,4)")) - F.col("prior_sales")).cast(
        "decimal(38,4)"
    )
    return (
        months.join(current, "m", "left")
        .join(shifted, "m", "left")
        .select(
            F.year("m").cast("int").alias("year"),
            F.month("m").cast("int").alias("month"),
            "current_sales",
            "prior_sales",
            growth_abs.alias("growth_abs"),
            ratio(growth_abs, "prior_sales").alias("growth_pct"),
        )
    )
