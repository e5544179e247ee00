"""Budget model builds and budget-versus-actual jobs.

The calendar of the budget facts runs from 1 January of the first clean sale
year to the last clean order date, so the last month is pro-rated. Actuals
come from the analysed sales; complete years are those before the year of
the latest analysed sale.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.numbers import ratio
from starledger.operators import budget as bud
from starledger.operators import ranking
from starledger.operators.clean import clean_sales
from starledger.operators.model import dim_date
from starledger.plans.common import ANALYSED_SALES_SQL, CLEAN_SALES_SQL, analysed, tables
from starledger.plans.storage import VersionedTable
from starledger.session import output_dir

log = logging.getLogger("starledger")


def annual_budgets(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return bud.budget_annual(t.budget_sheet, t.locations)


def seasonal_weights(spark: SparkSession, folder: str) -> DataFrame:
    return bud.budget_season(tables(spark, folder).budget_sheet)


def sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The daily calendar of the clean sales."""
    return dim_date(clean_sales(tables(spark, folder).sales_orders))


def monthly_budget(spark: SparkSession, folder: str, exact: bool = False) -> DataFrame:
    return bud.fact_budget_monthly(
        annual_budgets(spark, folder), seasonal_weights(spark, folder), sales_calendar(spark, folder), exact
    )


def written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as a new version of table ``name`` and read it back."""
    path = VersionedTable(spark, output_dir(spark, "tables", name)).write(df)
    return spark.read.schema(df.schema).parquet(path)


def budget_annual_build(spark: SparkSession, folder: str) -> DataFrame:
    """Annual budget of known locations, written as ``budget_annual``."""
    out = written(spark, "budget_annual", annual_budgets(spark, folder))
    t = tables(spark, folder)
    log.info("annual budget: %d budget ids of unknown locations dropped",
             bud.budget_orphans(t.budget_sheet, t.locations).select("location_id").distinct().count())
    return out


BUDGET_ANNUAL_BUILD_SQL = """
SELECT location_id, name AS budget_label, revenue AS annual_budget FROM budget_sheet
WHERE location_id IS NOT NULL AND location_id IN (SELECT location_id FROM locations)"""


def budget_season_build(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve monthly allocation weights, written as ``budget_season``."""
    out = written(spark, "budget_season", seasonal_weights(spark, folder))
    log.info("seasonal weights add up to %s", out.agg(F.sum("allocation")).first()[0])
    return out


BUDGET_SEASON_BUILD_SQL = """
SELECT month AS month_short, CAST(month_number AS INTEGER) AS month_number, monthly_allocation AS allocation
FROM budget_sheet WHERE month_number IS NOT NULL"""


def budget_fact_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly budget per known location, the partial last month pro-rated,
    written as ``fact_budget``."""
    return written(spark, "fact_budget", monthly_budget(spark, folder))


# Budget model tables over the calendar of the clean sales.
BUDGET_MODEL_SQL = """,
cal_bounds AS (SELECT CAST(date_trunc('year', MIN(order_date)) AS DATE) AS first, MAX(order_date) AS last
               FROM clean_sales),
cal AS (SELECT CAST(d AS DATE) AS date FROM cal_bounds,
        generate_series(CAST(cal_bounds.first AS TIMESTAMP), CAST(cal_bounds.last AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)),
cal_months AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
                      COUNT(*) AS covered, day(last_day(MIN(date))) AS dim FROM cal GROUP BY 1, 2),
season AS (SELECT CAST(month_number AS INTEGER) AS month, monthly_allocation AS allocation
           FROM budget_sheet WHERE month_number IS NOT NULL),
annual AS (SELECT location_id, revenue AS annual_budget FROM budget_sheet
           WHERE location_id IS NOT NULL AND location_id IN (SELECT location_id FROM locations)),
fact_budget AS (
    SELECT a.location_id, m.year, m.month, CAST(a.annual_budget * s.allocation AS DOUBLE) * m.covered / m.dim AS budget
    FROM annual a CROSS JOIN cal_months m JOIN season s ON s.month = m.month
)"""

BUDGET_FACT_MONTHLY_SQL = CLEAN_SALES_SQL + BUDGET_MODEL_SQL + "\nSELECT * FROM fact_budget"


def budget_fact_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily budget per known location and calendar day, written as ``fact_budget_daily``."""
    return written(spark, "fact_budget_daily", daily_budget(spark, folder))


def daily_budget(spark: SparkSession, folder: str) -> DataFrame:
    return bud.fact_budget_daily(
        annual_budgets(spark, folder), seasonal_weights(spark, folder), sales_calendar(spark, folder)
    )


BUDGET_FACT_DAILY_SQL = CLEAN_SALES_SQL + BUDGET_MODEL_SQL + """
SELECT a.location_id, c.date, CAST(a.annual_budget * s.allocation AS DOUBLE) / day(last_day(c.date)) AS daily_budget
FROM annual a CROSS JOIN cal c LEFT JOIN season s ON s.month = month(c.date)"""


def budget_vs_actual(spark: SparkSession, folder: str, exact: bool = False) -> DataFrame:
    return bud.budget_vs_actual(analysed(spark, folder), monthly_budget(spark, folder, exact))


def budget_vs_actual_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Actual sales against the daily budget per location and day: every
    calendar day of a budgeted location, and every day with sales."""
    actual = analysed(spark, folder).groupBy("location_id", F.col("order_date").alias("date")).agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("actual"))
    both = actual.join(daily_budget(spark, folder), ["location_id", "date"], "full").select(
        "location_id", "date", F.coalesce("actual", F.lit(0)).cast("decimal(38,4)").alias("actual"),
        F.coalesce("daily_budget", F.lit(0.0)).alias("budget"))
    return both.select("*", (F.col("actual").cast("double") - F.col("budget")).alias("variance"),
                       ratio("actual", "budget").alias("achievement"))


def budget_vs_actual_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly actual against budget per location over the complete years."""
    return budget_vs_actual(spark, folder)


_BVA_SQL = ANALYSED_SALES_SQL + BUDGET_MODEL_SQL + """,
last_year AS (SELECT year(MAX(order_date)) AS y FROM analysed),
act AS (SELECT location_id, year, month, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS actual
        FROM analysed, last_year WHERE year < last_year.y GROUP BY location_id, year, month),
bud AS (SELECT location_id, year, month, budget FROM fact_budget, last_year WHERE year < last_year.y),
bva AS (
    SELECT COALESCE(act.location_id, bud.location_id) AS location_id, COALESCE(act.year, bud.year) AS year,
           COALESCE(act.month, bud.month) AS month, act.actual, bud.budget,
           CAST(act.actual AS DOUBLE) - bud.budget AS variance
    FROM act FULL OUTER JOIN bud
      ON act.location_id = bud.location_id AND act.year = bud.year AND act.month = bud.month
)"""

BUDGET_VS_ACTUAL_MONTHLY_SQL = _BVA_SQL + "\nSELECT * FROM bva"


def budget_achievement_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total actual over total budget over the complete years."""
    return bud.achievement_total(budget_vs_actual(spark, folder))


BUDGET_ACHIEVEMENT_TOTAL_SQL = _BVA_SQL + """
SELECT SUM(CAST(actual AS DOUBLE)) AS actual_total, SUM(budget) AS budget_total,
       SUM(CAST(actual AS DOUBLE)) / NULLIF(SUM(budget), 0) AS achievement
FROM bva"""


def per_location(spark: SparkSession, folder: str) -> DataFrame:
    return bud.by_location(budget_vs_actual(spark, folder, exact=True), tables(spark, folder).locations)


def budget_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Actual, budget, achievement and status per location over the complete years."""
    return per_location(spark, folder)


_BY_LOCATION_SQL = _BVA_SQL + """,
bl AS (
    SELECT bva.location_id, ANY_VALUE(l.city) AS city, COALESCE(SUM(CAST(actual AS DOUBLE)), 0) AS actual,
           COALESCE(SUM(budget), 0) AS budget
    FROM bva LEFT JOIN locations l ON l.location_id = bva.location_id GROUP BY bva.location_id
),
bl2 AS (SELECT *, actual / NULLIF(budget, 0) AS achievement FROM bl)"""

BUDGET_BY_LOCATION_SQL = _BY_LOCATION_SQL + """
SELECT location_id, city, actual, budget, achievement,
       CASE WHEN budget = 0 THEN 'No budget' WHEN achievement >= 1 THEN 'Met / Exceeded'
            WHEN achievement >= 0.9 THEN 'Near target' ELSE 'Missed' END AS status
FROM bl2"""


def budget_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and budget per year and month over the complete years."""
    bva = budget_vs_actual(spark, folder)
    out = bva.groupBy("year", "month").agg(
        F.coalesce(F.sum(F.col("actual").cast("double")), F.lit(0.0)).alias("actual"),
        F.coalesce(F.sum("budget"), F.lit(0.0)).alias("budget"),
    )
    return out.select(
        "year",
        "month",
        F.make_date("year", "month", F.lit(1)).alias("month_start"),
        "actual",
        "budget",
        (F.col("actual") - F.col("budget")).alias("variance"),
    )


BUDGET_BY_MONTH_SQL = _BVA_SQL + """
SELECT year, month, make_date(year, month, 1) AS month_start, COALESCE(SUM(CAST(actual AS DOUBLE)), 0) AS actual,
       COALESCE(SUM(budget), 0) AS budget,
       COALESCE(SUM(CAST(actual AS DOUBLE)), 0) - COALESCE(SUM(budget), 0) AS variance
FROM bva GROUP BY year, month"""


def budget_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Locations at or above budget, below it and without one, and the lowest achievement."""
    return bud.status_counts(per_location(spark, folder))


BUDGET_STATUS_COUNTS_SQL = _BY_LOCATION_SQL + """
SELECT COUNT(*) FILTER (WHERE achievement >= 1) AS above, COUNT(*) FILTER (WHERE achievement < 1) AS below,
       COUNT(*) FILTER (WHERE budget = 0) AS no_budget, MIN(achievement) AS lowest_achievement
FROM bl2"""


def largest_budget_variances(spark: SparkSession, folder: str) -> DataFrame:
    """The three months of the year with the largest absolute variance."""
    bva = budget_vs_actual(spark, folder)
    per = bva.groupBy("month").agg(
        F.coalesce(F.sum(F.col("actual").cast("double")), F.lit(0.0)).alias("actual"),
        F.coalesce(F.sum("budget"), F.lit(0.0)).alias("budget"),
    ).withColumn("variance", F.col("actual") - F.col("budget")).withColumn("_abs", F.abs("variance"))
    top = ranking.top_n(per, "_abs", 3, "month")
    return top.select("position", "month", "actual", "budget", "variance")


LARGEST_BUDGET_VARIANCES_SQL = _BVA_SQL + """,
pm AS (SELECT month, COALESCE(SUM(CAST(actual AS DOUBLE)), 0) AS actual, COALESCE(SUM(budget), 0) AS budget
       FROM bva GROUP BY month)
SELECT * FROM (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY ABS(actual - budget) DESC, month) AS INTEGER) AS position,
           month, actual, budget, actual - budget AS variance FROM pm
) WHERE position <= 3"""


def budget_measures_by_county_month(spark: SparkSession, folder: str) -> DataFrame:
    """Budget, actual, variance, variance share and achievement per county and
    month, a missing side counted as zero.

    Actuals and budget are each aggregated to (county, year, month) before the
    full join, so neither side multiplies the other.
    """
    a = analysed(spark, folder)
    counties = tables(spark, folder).locations.select("location_id", "county")
    actual = a.groupBy("county", "year", "month").agg(F.sum(F.col("line_sales").cast("double")).alias("actual"))
    budget = (
        monthly_budget(spark, folder)
        .join(counties, "location_id")
        .groupBy("county", "year", "month")
        .agg(F.sum("budget").alias("budget"))
    )
    a_, b_ = actual.alias("a"), budget.alias("b")
    on = (
        F.col("a.county").eqNullSafe(F.col("b.county"))
        & (F.col("a.year") == F.col("b.year"))
        & (F.col("a.month") == F.col("b.month"))
    )
    joined = a_.join(b_, on, "full").select(
        F.when(F.col("a.year").isNotNull(), F.col("a.county")).otherwise(F.col("b.county")).alias("county"),
        F.coalesce("a.year", "b.year").alias("year"),
        F.coalesce("a.month", "b.month").alias("month"),
        F.coalesce("a.actual", F.lit(0.0)).alias("actual"),
        F.coalesce("b.budget", F.lit(0.0)).alias("budget"),
    )
    variance = F.col("actual") - F.col("budget")
    return joined.select(
        "county",
        "year",
        "month",
        "actual",
        "budget",
        variance.alias("variance"),
        ratio(variance, "budget").alias("variance_pct"),
        ratio("actual", "budget").alias("achievement"),
    )


BUDGET_MEASURES_BY_COUNTY_MONTH_SQL = ANALYSED_SALES_SQL + BUDGET_MODEL_SQL + """,
act AS (SELECT county, year, month, SUM(CAST(line_sales AS DOUBLE)) AS actual FROM analysed GROUP BY 1, 2, 3),
bud AS (SELECT l.county, f.year, f.month, SUM(f.budget) AS budget
        FROM fact_budget f JOIN locations l ON l.location_id = f.location_id GROUP BY 1, 2, 3),
j AS (
    SELECT COALESCE(act.county, bud.county) AS county, COALESCE(act.year, bud.year) AS year,
           COALESCE(act.month, bud.month) AS month, COALESCE(act.actual, 0) AS actual, COALESCE(bud.budget, 0) AS budget
    FROM act FULL OUTER JOIN bud
      ON act.county IS NOT DISTINCT FROM bud.county AND act.year = bud.year AND act.month = bud.month
)
SELECT county, year, month, actual, budget, actual - budget AS variance,
       (actual - budget) / NULLIF(budget, 0) AS variance_pct, actual / NULLIF(budget, 0) AS achievement
FROM j"""


def lowest_achievement_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen locations with the lowest budget achievement."""
    per = per_location(spark, folder).where(F.col("achievement").isNotNull())
    low = ranking.top_n(per, "achievement", 15, "location_id", descending=False)
    return low.select("position", "location_id", "city", "actual", "budget", "achievement")


LOWEST_ACHIEVEMENT_LOCATIONS_SQL = _BY_LOCATION_SQL + """
SELECT * FROM (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY achievement, location_id) AS INTEGER) AS position,
           location_id, city, actual, budget, achievement FROM bl2 WHERE achievement IS NOT NULL
) WHERE position <= 15"""


def budget_rebuild_from_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """A budget per known location and month, rebuilt from actual sales."""
    return bud.budget_from_sales(analysed(spark, folder), tables(spark, folder).locations)


BUDGET_REBUILD_FROM_ACTUALS_SQL = ANALYSED_SALES_SQL + """,
last AS (SELECT year(MAX(order_date)) AS y FROM analysed),
w AS (SELECT CAST(m AS INTEGER) AS month,
             COALESCE(CAST((SELECT SUM(line_sales) FROM analysed, last WHERE year < y AND month = m) AS DOUBLE)
                      / NULLIF(CAST((SELECT SUM(line_sales) FROM analysed, last WHERE year < y) AS DOUBLE), 0), 0) AS weight
      FROM range(1, 13) AS t(m)),
a AS (SELECT l.location_id, CAST(COALESCE(SUM(line_sales), 0) AS DECIMAL(38,4)) AS annual_budget
      FROM locations l LEFT JOIN analysed s ON s.location_id = l.location_id AND s.year = (SELECT y - 1 FROM last) GROUP BY 1)
SELECT a.location_id, w.month, a.annual_budget, w.weight, CAST(a.annual_budget AS DOUBLE) * w.weight AS budget FROM a CROSS JOIN w"""
