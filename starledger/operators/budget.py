"""Budget model and budget-versus-actual analysis.

The budgeting sheet holds two tables side by side: annual budgets per
location and twelve seasonal weights. The annual figure applies to every
year. It is spread over calendar months (pro-rating a partial last month) or
over days. Actuals and budget are aggregated separately to a shared grain and
only then joined, so neither side multiplies the other.

Budget tables are bounded by locations x calendar periods, independent of the
sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.bands import budget_status
from starledger.functions.numbers import ratio
from starledger.operators.aggregates import in_complete_years


def budget_rows(budget_sheet: DataFrame) -> DataFrame:
    """The annual block: rows with a location id."""
    return budget_sheet.where(F.col("location_id").isNotNull()).select(
        "location_id",
        F.col("name").alias("budget_label"),
        F.col("revenue").alias("annual_budget"),
    )


def budget_annual(budget_sheet: DataFrame, locations: DataFrame) -> DataFrame:
    """Annual budget of known locations (exact id match)."""
    return budget_rows(budget_sheet).join(locations.select("location_id"), "location_id", "left_semi")


def budget_orphans(budget_sheet: DataFrame, locations: DataFrame) -> DataFrame:
    """Budget rows whose location is unknown."""
    return budget_rows(budget_sheet).join(locations.select("location_id"), "location_id", "left_anti")


def budget_season(budget_sheet: DataFrame) -> DataFrame:
    """The seasonal block: rows with a month number."""
    return budget_sheet.where(F.col("month_number").isNotNull()).select(
        F.col("month").alias("month_short"),
        F.col("month_number").cast("int").alias("month_number"),
        F.col("monthly_allocation").alias("allocation"),
    )


def calendar_months(calendar: DataFrame) -> DataFrame:
    """(year, month, days_covered, days_in_month) of a daily calendar."""
    return calendar.groupBy(
        F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days_covered"),
        F.dayofmonth(F.last_day(F.min("date"))).alias("days_in_month"),
    )


def fact_budget_monthly(annual: DataFrame, season: DataFrame, calendar: DataFrame, exact: bool = False) -> DataFrame:
    """Monthly budget per location: annual x weight x days covered / days in month.

    Months without a weight have no row. ``exact`` keeps the budget decimal,
    so that whole months add up without rounding.
    """
    months = calendar_months(calendar).join(
        season.where(F.col("allocation").isNotNull()).select(F.col("month_number").alias("month"), "allocation"), "month"
    )
    whole = F.col("annual_budget") * F.col("allocation")
    spread = whole.cast("double") * F.col("days_covered") / F.col("days_in_month")
    if exact:
        spread = F.when(F.col("days_covered") == F.col("days_in_month"), whole.cast("decimal(38,10)")).otherwise(
            spread.cast("decimal(38,10)"))
    return annual.select("location_id", "annual_budget").crossJoin(F.broadcast(months)).select(
        "location_id", "year", "month", spread.alias("budget")
    )


def fact_budget_daily(annual: DataFrame, season: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily budget per location and calendar day: annual x weight / days in
    month; null in a month without a weight."""
    days = calendar.select("date", F.month("date").cast("int").alias("month")).join(
        season.select(F.col("month_number").alias("month"), "allocation"), "month", "left"
    )
    daily = (F.col("annual_budget") * F.col("allocation")).cast("double") / F.dayofmonth(F.last_day("date"))
    return annual.select("location_id", "annual_budget").crossJoin(F.broadcast(days)).select(
        "location_id", "date", daily.alias("daily_budget")
    )


def monthly_actuals(sales: DataFrame, keys: tuple[str, ...] = ("location_id",)) -> DataFrame:
    return sales.groupBy(*keys, "year", "month").agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("actual")
    )


def budget_vs_actual(sales: DataFrame, fact_budget: DataFrame) -> DataFrame:
    """Monthly actual against budget per location over the complete years.

    Complete years are those before the year of the latest sale. Either side
    may be missing (null); variance is null when either is.
    """
    actual = monthly_actuals(in_complete_years(sales))
    last_year = sales.agg(F.year(F.max("order_date")).cast("int").alias("_last"))
    budget = fact_budget.crossJoin(F.broadcast(last_year)).where(F.col("year") < F.col("_last")).drop("_last")
    return actual.join(budget, ["location_id", "year", "month"], "full").select(
        "location_id",
        "year",
        "month",
        "actual",
        "budget",
        (F.col("actual").cast("double") - F.col("budget")).alias("variance"),
    )


def by_location(bva: DataFrame, locations: DataFrame) -> DataFrame:
    """Actual, budget, achievement and status per location (nulls as 0).
    Money is added up and compared as decimals."""
    nothing = F.lit(0).cast("decimal(38,10)")
    agg = bva.groupBy("location_id").agg(
        F.coalesce(F.sum("actual").cast("decimal(38,10)"), nothing).alias("actual"),
        F.coalesce(F.sum("budget").cast("decimal(38,10)"), nothing).alias("budget"),
    )
    ach = ratio("actual", "budget")
    return (
        agg.join(locations.select("location_id", "city"), "location_id", "left")
        .select(
            "location_id",
            "city",
            F.col("actual").cast("double").alias("actual"),
            F.col("budget").cast("double").alias("budget"),
            ach.alias("achievement"),
            budget_status("budget", "actual").alias("status"),
        )
    )


def achievement_total(bva: DataFrame) -> DataFrame:
    """Total actual over total budget, nulls skipped."""
    agg = bva.agg(
        F.sum(F.col("actual").cast("double")).alias("actual_total"),
        F.sum("budget").alias("budget_total"),
    )
    return agg.select("actual_total", "budget_total", ratio("actual_total", "budget_total").alias("achievement"))


def status_counts(per_location: DataFrame) -> DataFrame:
    return per_location.agg(
        F.count_if(F.col("status") == "Met / Exceeded").cast("bigint").alias("above"),
        F.count_if(F.col("status").isin("Near target", "Missed")).cast("bigint").alias("below"),
        F.count_if(F.col("budget") == 0).cast("bigint").alias("no_budget"),
        F.min("achievement").alias("lowest_achievement"),
    )


def budget_from_sales(sales: DataFrame, locations: DataFrame) -> DataFrame:
    """A budget learned from analysed sales: every location's sales of the last
    complete year, spread over the months by their share of all sales of the
    complete years.

    The twelve weights add up to 1 unless the complete years have no sales,
    when all are 0. Locations that never sold have a budget of 0.
    """
    zero = F.lit(0).cast("decimal(38,4)")
    complete = in_complete_years(sales)
    months = complete.groupBy("month").agg(F.sum("line_sales").alias("_sales"))
    total = complete.agg(F.sum("line_sales").alias("_total"))
    weights = sales.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month")).join(months, "month", "left").crossJoin(
        total).select("month", F.coalesce(ratio("_sales", "_total"), F.lit(0.0)).alias("weight"))
    last = sales.agg((F.year(F.max("order_date")) - 1).alias("_year"))
    annual = sales.join(F.broadcast(last), F.col("year") == F.col("_year")).groupBy("location_id").agg(F.sum("line_sales").alias("_annual"))
    return locations.select("location_id").join(annual, "location_id", "left").crossJoin(F.broadcast(weights)).select(
        "location_id", "month", F.coalesce("_annual", zero).cast("decimal(38,4)").alias("annual_budget"), "weight",
        (F.coalesce("_annual", zero).cast("double") * F.col("weight")).alias("budget"))
