"""Headline measures, breakdowns, distributions and correlations.

Every job reads the raw tables of ``folder``, builds the analysed sales
(complete lines, one per order id, inner-joined on exact ids to the product,
location, salesperson and customer masters) and aggregates it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.numbers import ratio
from starledger.operators import aggregates as agg
from starledger.operators.model import dim_customer, distinct_customers
from starledger.operators.clean import clean_sales
from starledger.operators.members import per_member
from starledger.operators.slicing import Slice
from starledger.plans.common import ANALYSED_SALES_SQL, CLEAN_SALES_SQL, analysed, tables

_KPI_SELECT = """
SELECT CAST(COALESCE(SUM(line_sales), 0) AS DECIMAL(38,4)) AS total_sales,
       CAST(COALESCE(SUM(total_cost), 0) AS DECIMAL(38,4)) AS total_cost,
       CAST(COALESCE(SUM(line_sales), 0) - COALESCE(SUM(total_cost), 0) AS DECIMAL(38,4)) AS gross_profit,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT location_id) AS locations_sold_in,
       CAST(SUM(line_sales) - SUM(total_cost) AS DOUBLE) / NULLIF(CAST(SUM(line_sales) AS DOUBLE), 0) AS gross_margin,
       CAST(SUM(line_sales) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) AS avg_order_value,
       CAST(SUM(line_sales) AS DOUBLE) / NULLIF(CAST(SUM(quantity) AS DOUBLE), 0) AS avg_selling_price,
       CAST(SUM(line_sales) - SUM(total_cost) AS DOUBLE) / NULLIF(CAST(SUM(quantity) AS DOUBLE), 0) AS profit_per_unit,
       AVG(CAST(unit_price AS DOUBLE)) AS avg_line_price
FROM analysed"""


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures of all analysed sales in one row."""
    return agg.kpi_row(analysed(spark, folder))


KPI_SUMMARY_SQL = ANALYSED_SALES_SQL + _KPI_SELECT


def kpi_summary_keep_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, cost and profit keeping lines with unknown ids; an unknown
    product costs nothing. Only the product master is joined."""
    t = tables(spark, folder)
    fact = clean_sales(t.sales_orders)
    costs = t.products.select("product_id", F.col("cost").alias("_cost"), F.lit(True).alias("_known"))
    lines = fact.join(costs, "product_id", "left").select(
        "order_id",
        "line_sales",
        (F.col("quantity") * F.coalesce("_cost", F.lit(0).cast("decimal(19,4)"))).cast("decimal(38,4)").alias("cost"),
        F.col("_known").isNull().alias("orphan"),
    )
    out = lines.agg(
        agg.money_sum("line_sales").alias("total_sales"),
        agg.money_sum("cost").alias("total_cost"),
        F.coalesce(F.sum(F.when(F.col("orphan"), F.col("line_sales"))), agg.zero_money())
        .cast("decimal(38,4)")
        .alias("orphan_product_sales"),
        # One row per order id (products are unique), so orders = rows.
        F.count(F.lit(1)).alias("total_orders"),
    )
    return out.select(
        "total_sales",
        "total_cost",
        (F.col("total_sales") - F.col("total_cost")).cast("decimal(38,4)").alias("gross_profit"),
        "orphan_product_sales",
        "total_orders",
    )


KPI_SUMMARY_KEEP_ORPHANS_SQL = CLEAN_SALES_SQL + """
SELECT CAST(COALESCE(SUM(s.line_sales), 0) AS DECIMAL(38,4)) AS total_sales,
       CAST(COALESCE(SUM(s.quantity * COALESCE(p.cost, 0)), 0) AS DECIMAL(38,4)) AS total_cost,
       CAST(COALESCE(SUM(s.line_sales), 0) - COALESCE(SUM(s.quantity * COALESCE(p.cost, 0)), 0) AS DECIMAL(38,4)) AS gross_profit,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NULL THEN s.line_sales END), 0) AS DECIMAL(38,4)) AS orphan_product_sales,
       COUNT(DISTINCT s.order_id) AS total_orders
FROM clean_sales s LEFT JOIN products p ON p.product_id = s.product_id"""


def slice_kpis(
    spark: SparkSession,
    folder: str,
    years: Collection[int] | None = None,
    months: Collection[int] | None = None,
    states: Collection[str] | None = None,
    counties: Collection[str] | None = None,
    cities: Collection[str] | None = None,
    product_ids: Collection[str] | None = None,
    customer_ids: Collection[str] | None = None,
    salesperson_ids: Collection[str] | None = None,
) -> DataFrame:
    """Headline measures under a slice: each argument is an optional set of
    allowed values; None does not filter, an empty set selects nothing."""
    chosen = Slice(years, months, states, counties, cities, product_ids, customer_ids, salesperson_ids)
    return agg.kpi_row(chosen.sales(analysed(spark, folder)))


SLICE_KPIS_SQL = KPI_SUMMARY_SQL


def slice_kpis_with_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures of the two complete years for the forty lowest product
    numbers in the counties of the largest location and of one that is often
    misspelt."""
    counties = tables(spark, folder).locations.where(F.col("location_id").isin("LC105", "LC117")).select("county").distinct()
    return slice_kpis(spark, folder, years=[2022, 2023], counties=[r[0] for r in counties.collect() if r[0] is not None],
                      product_ids=[f"P{n}" for n in range(5000, 5040)])


def sales_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit, units, orders, margin, share and dense rank per product."""
    a = analysed(spark, folder)
    names = tables(spark, folder).products.select("product_id", "product_name")
    out = agg.sales_by(a, ["product_id"], names)
    return out.select(
        "product_id", "product_name", "sales", "profit", "quantity", "orders", "margin", "share", "sales_rank"
    )


def sales_by_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit, units, orders, margin, share and dense rank per customer,
    told apart by id. A line of unknown cost adds no profit."""
    names = dim_customer(tables(spark, folder).customers).select("customer_id", "customer_label")
    out = agg.sales_by(analysed(spark, folder), ["customer_id"], names)
    profit = F.coalesce("profit", F.lit(0)).cast("decimal(38,4)")
    return out.select("customer_id", "customer_label", "sales", profit.alias("profit"), "quantity", "orders",
                      ratio(profit, "sales").alias("margin"), "share", "sales_rank")


def sales_by_salesperson_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit, units, orders, margin, share and dense rank per salesperson."""
    names = tables(spark, folder).salespeople.select("salesperson_id", "salesperson_name")
    return agg.sales_by(analysed(spark, folder), ["salesperson_id"], names).select(
        "salesperson_id", "salesperson_name", "sales", "profit", "quantity", "orders", "margin", "share", "sales_rank")


_GROUPED_SQL = """,
g AS (
    SELECT {key}, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales, CAST(SUM(profit) AS DECIMAL(38,4)) AS profit,
           CAST(SUM(quantity) AS BIGINT) AS quantity, COUNT(DISTINCT order_id) AS orders
    FROM analysed GROUP BY {key}
)
SELECT {select}, sales, profit, quantity, orders,
       CAST(profit AS DOUBLE) / NULLIF(CAST(sales AS DOUBLE), 0) AS margin,
       CAST(sales AS DOUBLE) / NULLIF(CAST(SUM(sales) OVER () AS DOUBLE), 0) AS share,
       CAST(DENSE_RANK() OVER (ORDER BY sales DESC) AS INTEGER) AS sales_rank
FROM g {join}"""

SALES_BY_DIMENSION_SQL = ANALYSED_SALES_SQL + _GROUPED_SQL.format(
    key="product_id",
    select="g.product_id, p.product_name",
    join="JOIN products p ON p.product_id = g.product_id",
)


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit, units, orders, margin, share and rank per calendar year."""
    out = agg.sales_by(analysed(spark, folder), ["year"], calendar_bounded=True)
    return out.select("year", "sales", "profit", "quantity", "orders", "margin", "share", "sales_rank")


SALES_BY_YEAR_SQL = ANALYSED_SALES_SQL + _GROUPED_SQL.format(key="year", select="year", join="")


def sales_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and orders per day, month and quarter."""
    return agg.period_series(analysed(spark, folder))


SALES_SERIES_SQL = ANALYSED_SALES_SQL + """
SELECT 'day' AS grain, order_date AS period_start, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales, COUNT(*) AS orders
FROM analysed GROUP BY order_date
UNION ALL
SELECT 'month', CAST(date_trunc('month', order_date) AS DATE), CAST(SUM(line_sales) AS DECIMAL(38,4)), COUNT(*)
FROM analysed GROUP BY 2
UNION ALL
SELECT 'quarter', CAST(date_trunc('quarter', order_date) AS DATE), CAST(SUM(line_sales) AS DECIMAL(38,4)), COUNT(*)
FROM analysed GROUP BY 2"""


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month of year and by quarter of year over the complete years."""
    full = agg.in_complete_years(analysed(spark, folder))
    tagged = full.select(
        F.explode(
            F.array(
                F.struct(F.lit("month").alias("period_type"), F.col("month").alias("period")),
                F.struct(F.lit("quarter").alias("period_type"), F.col("quarter").alias("period")),
            )
        ).alias("p"),
        "line_sales",
    )
    return tagged.groupBy("p.period_type", "p.period").agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("sales")
    )


SEASONALITY_SQL = ANALYSED_SALES_SQL + """,
full_years AS (SELECT * FROM analysed WHERE year < (SELECT year(MAX(order_date)) FROM analysed))
SELECT 'month' AS period_type, month AS period, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales FROM full_years GROUP BY month
UNION ALL
SELECT 'quarter', quarter, CAST(SUM(line_sales) AS DECIMAL(38,4)) FROM full_years GROUP BY quarter"""


def sales_years(spark: SparkSession, folder: str) -> list[int]:
    """The calendar years spanned by complete sales lines (a two-value
    aggregate over the raw scan), used to name pivot columns."""
    so = tables(spark, folder).sales_orders
    row = so.where(F.col("order_date").isNotNull()).agg(
        F.year(F.min("order_date")).alias("lo"), F.year(F.max("order_date")).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return []
    return list(range(int(row["lo"]), int(row["hi"]) + 1))


def salesperson_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per salesperson with one column per year."""
    years = sales_years(spark, folder)
    a = analysed(spark, folder)
    pivot = agg.year_pivot(a, "salesperson_id", years)
    names = tables(spark, folder).salespeople.select("salesperson_id", "salesperson_name")
    return pivot.join(names, "salesperson_id", "left").select(
        "salesperson_id", "salesperson_name", *[f"sales_{y}" for y in years]
    )


SALESPERSON_YEAR_PIVOT_SQL = ANALYSED_SALES_SQL + """
SELECT salesperson_id, ANY_VALUE(salesperson_name) AS salesperson_name,
       CAST(SUM(CASE WHEN year = 2022 THEN line_sales END) AS DECIMAL(38,4)) AS sales_2022,
       CAST(SUM(CASE WHEN year = 2023 THEN line_sales END) AS DECIMAL(38,4)) AS sales_2023,
       CAST(SUM(CASE WHEN year = 2024 THEN line_sales END) AS DECIMAL(38,4)) AS sales_2024
FROM analysed GROUP BY salesperson_id"""


def daily_avg_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sales over the days that have sales."""
    a = analysed(spark, folder)
    out = a.agg(F.count_distinct("order_date").alias("days_with_sales"), F.sum("line_sales").alias("_t"))
    return out.select("days_with_sales", ratio("_t", "days_with_sales").alias("daily_avg_sales"))


DAILY_AVG_SALES_SQL = ANALYSED_SALES_SQL + """
SELECT COUNT(DISTINCT order_date) AS days_with_sales,
       CAST(SUM(line_sales) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_date), 0) AS daily_avg_sales
FROM analysed"""


def customer_sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per bin of total sales, thirty equal-width bins."""
    per_customer = analysed(spark, folder).groupBy("customer_id").agg(F.sum("line_sales").alias("x"))
    h = agg.histogram(per_customer, "x", 30)
    return h.select("bin", "bin_low", "bin_high", F.col("n").alias("customers"))


CUSTOMER_SALES_HISTOGRAM_SQL = ANALYSED_SALES_SQL + """,
c AS (SELECT customer_id, CAST(SUM(line_sales) AS DOUBLE) AS x FROM analysed GROUP BY customer_id),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 30 AS w FROM c),
binned AS (
    SELECT CASE WHEN b.w > 0 THEN LEAST(CAST(FLOOR((c.x - b.lo) / b.w) AS INTEGER) + 1, 30) ELSE 30 END AS bin
    FROM c, b
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT bins.bin, b.lo + (bins.bin - 1) * b.w AS bin_low, b.lo + bins.bin * b.w AS bin_high,
       (SELECT COUNT(*) FROM binned WHERE binned.bin = bins.bin) AS customers
FROM bins, b WHERE b.lo IS NOT NULL"""


def _location_pairs(spark: SparkSession, folder: str, attribute: str) -> DataFrame:
    per_loc = analysed(spark, folder).groupBy("location_id").agg(F.sum("line_sales").alias("sales"))
    attrs = tables(spark, folder).locations.select("location_id", attribute)
    return per_loc.join(attrs, "location_id").where(F.col(attribute).isNotNull())


def population_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of population and sales across locations with sales."""
    r = agg.pearson(_location_pairs(spark, folder, "population"), "population", "sales")
    return r.select(F.col("n").alias("locations"), "r")


_CORR_SQL = """,
pairs AS (
    SELECT CAST(l.{attr} AS DOUBLE) AS x, CAST(SUM(a.line_sales) AS DOUBLE) AS y
    FROM analysed a JOIN locations l ON l.location_id = a.location_id
    WHERE l.{attr} IS NOT NULL GROUP BY a.location_id, l.{attr}
)
SELECT COUNT(*) AS locations,
       CASE WHEN COUNT(*) >= 2 AND VAR_SAMP(x) > 0 AND VAR_SAMP(y) > 0
            THEN COVAR_SAMP(x, y) / SQRT(VAR_SAMP(x) * VAR_SAMP(y)) END AS r
FROM pairs"""

POPULATION_SALES_CORRELATION_SQL = ANALYSED_SALES_SQL + _CORR_SQL.format(attr="population")


def income_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of median income and sales across locations with sales."""
    r = agg.pearson(_location_pairs(spark, folder, "median_income"), "median_income", "sales")
    return r.select(F.col("n").alias("locations"), "r")


INCOME_SALES_CORRELATION_SQL = ANALYSED_SALES_SQL + _CORR_SQL.format(attr="median_income")


def population_sales_trendline(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of location sales on population."""
    fit = agg.least_squares(_location_pairs(spark, folder, "population"), "population", "sales")
    return fit.select(F.col("n").alias("points"), "slope", "intercept", "r_squared")


POPULATION_SALES_TRENDLINE_SQL = ANALYSED_SALES_SQL + """,
pairs AS (
    SELECT CAST(l.population AS DOUBLE) AS x, CAST(SUM(a.line_sales) AS DOUBLE) AS y
    FROM analysed a JOIN locations l ON l.location_id = a.location_id
    WHERE l.population IS NOT NULL GROUP BY a.location_id, l.population
)
SELECT COUNT(*) AS points,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(x) > 0 THEN REGR_SLOPE(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(x) > 0 THEN REGR_INTERCEPT(y, x) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(x) > 0 THEN REGR_R2(y, x) END AS r_squared
FROM pairs"""


def sales_per_capita_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per thousand residents and per household for each county.

    Sales and demographics are aggregated separately to the county and only
    then joined, so population is never summed over sales rows.
    """
    a = analysed(spark, folder)
    sales = a.groupBy("county").agg(F.sum("line_sales").cast("decimal(38,4)").alias("sales"))
    demo = tables(spark, folder).locations.groupBy("county").agg(
        F.sum("population").cast("bigint").alias("population"),
        F.sum("households").cast("bigint").alias("households"),
    )
    joined = sales.join(demo, sales["county"].eqNullSafe(demo["county"]), "left").drop(demo["county"])
    return joined.select(
        "county",
        "sales",
        "population",
        "households",
        (ratio("sales", "population") * 1000).alias("sales_per_1k"),
        ratio("sales", "households").alias("sales_per_household"),
    )


SALES_PER_CAPITA_BY_COUNTY_SQL = ANALYSED_SALES_SQL + """,
s AS (SELECT county, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales FROM analysed GROUP BY county),
d AS (SELECT county, CAST(SUM(population) AS BIGINT) AS population, CAST(SUM(households) AS BIGINT) AS households
      FROM locations GROUP BY county)
SELECT s.county, s.sales, d.population, d.households,
       CAST(s.sales AS DOUBLE) / NULLIF(CAST(d.population AS DOUBLE), 0) * 1000 AS sales_per_1k,
       CAST(s.sales AS DOUBLE) / NULLIF(CAST(d.households AS DOUBLE), 0) AS sales_per_household
FROM s LEFT JOIN d ON d.county IS NOT DISTINCT FROM s.county"""


def approx_monthly_active_customers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++ sketches,
    merged per month; relative standard deviation ``rsd``)."""
    a = analysed(spark, folder)
    return a.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers")
    )


def approx_order_value_quantiles_by_location(spark: SparkSession, folder: str,
                                             accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of order value per location.

    Quantile sketches are built per task and merged, so the location holding
    a tenth of all sales is never gathered in one place; rank error is at
    most 1/``accuracy`` of the location's orders.
    """
    a = analysed(spark, folder)
    q = a.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("line_sales").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "location_id",
        "orders",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def product_share_within_county(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's share of sales within each county."""
    a = analysed(spark, folder)
    pairs = a.groupBy("county", "product_id").agg(F.sum("line_sales").cast("decimal(38,4)").alias("sales"))
    # The county total is a window over the (county, product) aggregates:
    # partitioned by county, and a null county is a county of its own.
    county_total = F.sum("sales").over(Window.partitionBy("county"))
    return pairs.select("county", "product_id", "sales", ratio("sales", county_total).alias("share"))


PRODUCT_SHARE_WITHIN_COUNTY_SQL = ANALYSED_SALES_SQL + """,
p AS (SELECT county, product_id, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales FROM analysed GROUP BY county, product_id)
SELECT county, product_id, sales,
       CAST(sales AS DOUBLE) / NULLIF(CAST(SUM(sales) OVER (PARTITION BY county) AS DOUBLE), 0) AS share
FROM p"""


def customer_and_salesperson_share_within_county(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's and each salesperson's share of sales within each
    county. A county's total is added up from its members and joined back, so
    no task holds all customers of a county."""
    pairs = per_member(analysed(spark, folder), ("customer", "salesperson")).groupBy("county", "dimension", "member_id").agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("sales"))
    totals = pairs.where("dimension = 'salesperson'").groupBy(F.col("county").alias("_county")).agg(F.sum("sales").alias("_total"))
    return pairs.join(totals, F.col("county").eqNullSafe(F.col("_county"))).select(
        "county", "dimension", "member_id", "sales", ratio("sales", "_total").alias("share"))


CUSTOMER_AND_SALESPERSON_SHARE_WITHIN_COUNTY_SQL = ANALYSED_SALES_SQL + """,
p AS (
    SELECT county, 'customer' AS dimension, customer_id AS member_id, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales
    FROM analysed GROUP BY ALL
    UNION ALL SELECT county, 'salesperson', salesperson_id, CAST(SUM(line_sales) AS DECIMAL(38,4)) FROM analysed GROUP BY ALL
)
SELECT *, CAST(sales AS DOUBLE) / NULLIF(CAST(SUM(sales) OVER (PARTITION BY county, dimension) AS DOUBLE), 0) AS share FROM p"""


def product_profit_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by profit, dense ranks."""
    per = analysed(spark, folder).groupBy("product_id").agg(F.sum("profit").cast("decimal(38,4)").alias("profit"))
    return agg.with_dense_rank(per, "profit", "profit_rank")


PRODUCT_PROFIT_RANK_SQL = ANALYSED_SALES_SQL + """
SELECT product_id, CAST(SUM(profit) AS DECIMAL(38,4)) AS profit,
       CAST(DENSE_RANK() OVER (ORDER BY SUM(profit) DESC) AS INTEGER) AS profit_rank
FROM analysed GROUP BY product_id"""


def date_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Sales at every level of the date hierarchy, as one rollup."""
    a = analysed(spark, folder)
    r = a.rollup("year", "quarter", "month", "order_date").agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("sales"),
        F.grouping_id("year", "quarter", "month", "order_date").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 15, "all")
        .when(F.col("_gid") == 7, "year")
        .when(F.col("_gid") == 3, "quarter")
        .when(F.col("_gid") == 1, "month")
        .otherwise("day")
    )
    return r.select(
        level.alias("level"),
        "year",
        "quarter",
        "month",
        F.col("order_date").alias("date"),
        "sales",
    )


DATE_DRILLDOWN_SQL = ANALYSED_SALES_SQL + """
SELECT CASE GROUPING_ID(year, quarter, month, order_date)
            WHEN 15 THEN 'all' WHEN 7 THEN 'year' WHEN 3 THEN 'quarter' WHEN 1 THEN 'month' ELSE 'day' END AS level,
       year, quarter, month, order_date AS date, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales
FROM analysed GROUP BY ROLLUP (year, quarter, month, order_date)"""


def profile(spark: SparkSession, folder: str, names: DataFrame) -> DataFrame:
    """Sales, profit, margin, orders and the monthly series of every member.
    ``names`` holds the members' id, under its name in the sales, and label.

    The monthly series is aggregated to (member, month) first, so each
    member gathers at most one element per month, never its sales lines.
    """
    key, label = names.columns
    a = analysed(spark, folder)
    monthly = (
        a.groupBy(key, F.date_format("order_date", "yyyy-MM").alias("year_month"))
        .agg(F.sum("line_sales").cast("decimal(38,4)").alias("sales"))
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct("year_month", "sales"))).alias("monthly"))
    )
    return agg.group_measures(a, [key]).join(monthly, key).join(names, key, "left").select(
        key, label, "sales", "profit", ratio("profit", "sales").alias("margin"), "orders", "monthly")


def entity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of every product."""
    return profile(spark, folder, tables(spark, folder).products.select("product_id", "product_name"))


def entity_profile_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of every customer, salesperson and location, told apart by
    id. A line of unknown cost adds no profit. The sales are read once and
    reduced to members and months before any member's series is gathered."""
    t = tables(spark, folder)
    names = [df.select(F.lit(dimension).alias("dimension"), F.col(key).alias("member_id"), F.col(label).alias("member_name"))
             for dimension, df, key, label in (
                 ("customer", distinct_customers(t.customers), "customer_id", "customer_name"),
                 ("salesperson", t.salespeople, "salesperson_id", "salesperson_name"), ("location", t.locations, "location_id", "city"))]
    months = per_member(analysed(spark, folder), ("customer", "salesperson", "location")).groupBy(
        "dimension", "member_id", F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("sales"), F.sum("profit").alias("profit"), F.count("*").alias("orders"))
    members = months.groupBy("dimension", "member_id").agg(
        F.sum("sales").cast("decimal(38,4)").alias("sales"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(38,4)").alias("profit"), F.sum("orders").alias("orders"),
        F.array_sort(F.collect_list(F.struct("year_month", "sales"))).alias("monthly"))
    return members.join(names[0].unionAll(names[1]).unionAll(names[2]), ["dimension", "member_id"], "left").select(
        "dimension", "member_id", "member_name", "sales", "profit", ratio("profit", "sales").alias("margin"), "orders", "monthly")


ENTITY_PROFILE_CUSTOMERS_SQL = ANALYSED_SALES_SQL + """,
members AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, a.* FROM analysed a
    UNION ALL SELECT 'salesperson', salesperson_id, a.* FROM analysed a
    UNION ALL SELECT 'location', location_id, a.* FROM analysed a
),
names AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, customer_name AS member_name FROM distinct_customers
    UNION ALL SELECT 'salesperson', salesperson_id, salesperson_name FROM salespeople
    UNION ALL SELECT 'location', location_id, city FROM locations
),
months AS (SELECT dimension, member_id, strftime(order_date, '%Y-%m') AS year_month, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales
           FROM members GROUP BY ALL),
series AS (SELECT dimension, member_id, LIST({'year_month': year_month, 'sales': sales} ORDER BY year_month) AS monthly FROM months GROUP BY ALL)
SELECT m.dimension, m.member_id, n.member_name, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales,
       CAST(COALESCE(SUM(profit), 0) AS DECIMAL(38,4)) AS profit,
       CAST(COALESCE(SUM(profit), 0) AS DOUBLE) / NULLIF(CAST(SUM(line_sales) AS DOUBLE), 0) AS margin, COUNT(*) AS orders, s.monthly
FROM members m JOIN series s ON s.dimension = m.dimension AND s.member_id = m.member_id
LEFT JOIN names n ON n.dimension = m.dimension AND n.member_id = m.member_id GROUP BY m.dimension, m.member_id, n.member_name, s.monthly"""


ENTITY_PROFILE_SQL = ANALYSED_SALES_SQL + """,
m AS (SELECT product_id, strftime(order_date, '%Y-%m') AS year_month, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales
      FROM analysed GROUP BY 1, 2),
series AS (SELECT product_id, LIST({'year_month': year_month, 'sales': sales} ORDER BY year_month) AS monthly
           FROM m GROUP BY product_id),
t AS (SELECT product_id, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales, CAST(SUM(profit) AS DECIMAL(38,4)) AS profit,
             COUNT(DISTINCT order_id) AS orders FROM analysed GROUP BY product_id)
SELECT t.product_id, p.product_name, t.sales, t.profit,
       CAST(t.profit AS DOUBLE) / NULLIF(CAST(t.sales AS DOUBLE), 0) AS margin, t.orders, series.monthly
FROM t JOIN series ON series.product_id = t.product_id LEFT JOIN products p ON p.product_id = t.product_id"""


def territory_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: coordinates, population, sales measures, share, rank and
    sales per thousand residents."""
    a = analysed(spark, folder)
    attrs = tables(spark, folder).locations.select("location_id", "city", "latitude", "longitude", "population")
    out = agg.sales_by(a, ["location_id"], attrs)
    return out.select(
        "location_id",
        "city",
        "latitude",
        "longitude",
        "population",
        "sales",
        "profit",
        "quantity",
        "orders",
        "margin",
        "share",
        "sales_rank",
        (ratio("sales", "population") * 1000).alias("sales_per_1k"),
    )


TERRITORY_TABLE_SQL = ANALYSED_SALES_SQL + """,
g AS (
    SELECT location_id, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales, CAST(SUM(profit) AS DECIMAL(38,4)) AS profit,
           CAST(SUM(quantity) AS BIGINT) AS quantity, COUNT(DISTINCT order_id) AS orders
    FROM analysed GROUP BY location_id
)
SELECT g.location_id, l.city, l.latitude, l.longitude, l.population, g.sales, g.profit, g.quantity, g.orders,
       CAST(g.profit AS DOUBLE) / NULLIF(CAST(g.sales AS DOUBLE), 0) AS margin,
       CAST(g.sales AS DOUBLE) / NULLIF(CAST(SUM(g.sales) OVER () AS DOUBLE), 0) AS share,
       CAST(DENSE_RANK() OVER (ORDER BY g.sales DESC) AS INTEGER) AS sales_rank,
       CAST(g.sales AS DOUBLE) / NULLIF(CAST(l.population AS DOUBLE), 0) * 1000 AS sales_per_1k
FROM g JOIN locations l ON l.location_id = g.location_id"""


def list_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: orders charged at, below and above its list price and below
    its cost, and what the deviations from the list price are worth. Counts
    against an unknown price or cost are null."""
    a = analysed(spark, folder).join(tables(spark, folder).products.select("product_id", "current_price", "cost"), "product_id")
    price, listed = F.col("unit_price"), F.col("current_price")
    known = a.groupBy("product_id", "current_price", "cost").agg(
        F.count("*").alias("orders"), F.count_if(price == listed).alias("at_list"), F.count_if(price < listed).alias("below_list"),
        F.count_if(price > listed).alias("above_list"), F.count_if(price < F.col("cost")).alias("below_cost"),
        F.sum(F.col("quantity") * (price - listed)).cast("decimal(38,4)").alias("price_effect"), F.max(price).alias("highest"))
    return known.select(
        "product_id", "orders", *[F.when(listed.isNotNull(), F.col(c)).alias(c) for c in ("at_list", "below_list", "above_list")],
        F.when(F.col("cost").isNotNull(), F.col("below_cost")).alias("below_cost"), "price_effect",
        ratio("highest", "current_price").alias("highest_ratio"))


LIST_PRICE_CHECK_SQL = ANALYSED_SALES_SQL + """
SELECT a.product_id, COUNT(*) AS orders, CASE WHEN current_price IS NOT NULL THEN COUNT(*) FILTER (unit_price = current_price) END AS at_list,
       CASE WHEN current_price IS NOT NULL THEN COUNT(*) FILTER (unit_price < current_price) END AS below_list,
       CASE WHEN current_price IS NOT NULL THEN COUNT(*) FILTER (unit_price > current_price) END AS above_list,
       CASE WHEN cost IS NOT NULL THEN COUNT(*) FILTER (unit_price < cost) END AS below_cost,
       CAST(SUM(quantity * (unit_price - current_price)) AS DECIMAL(38,4)) AS price_effect,
       MAX(CAST(unit_price AS DOUBLE)) / NULLIF(CAST(current_price AS DOUBLE), 0) AS highest_ratio
FROM analysed a JOIN products p ON p.product_id = a.product_id GROUP BY a.product_id, current_price, cost"""
