"""Customers: how many were active where and when, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.numbers import ratio
from starledger.operators.active import by_area, by_period, daily_summaries
from starledger.plans.common import ANALYSED_SALES_SQL, analysed
from starledger.plans.periods import LAST_N_DAYS
from starledger.plans.storage import VersionedTable
from starledger.session import output_dir, written_once


def active_customers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active customers of every area and period, within a few percent.

    The summaries of locations and days are written as the table
    ``active_customers``; every figure comes from it.
    """
    table = VersionedTable(spark, output_dir(spark, "tables", "active_customers"))
    table.write(daily_summaries(analysed(spark, folder)))
    return by_area(by_period(table.read(), LAST_N_DAYS))


# The exact numbers that the summaries estimate.
ACTIVE_CUSTOMERS_EXACT_SQL = ANALYSED_SALES_SQL + """,
days AS (SELECT *, (SELECT MAX(order_date) FROM analysed) - order_date AS age FROM analysed),
periods AS (
    SELECT location_id, county, customer_id, unnest([strftime(order_date, '%Y'), year || '-Q' || quarter, strftime(order_date, '%Y-%m'),
           CASE WHEN age < 7 THEN 'last 7 days' END, CASE WHEN age < 14 THEN 'last 14 days' END, CASE WHEN age < 30 THEN 'last 30 days' END,
           CASE WHEN age < 90 THEN 'last 90 days' END, CASE WHEN age < 180 THEN 'last 180 days' END,
           CASE WHEN age < 360 THEN 'last 360 days' END]) AS period
    FROM days
)
SELECT 'all' AS area_level, NULL AS area, period, COUNT(DISTINCT customer_id) AS customers FROM periods WHERE period IS NOT NULL GROUP BY period
UNION ALL SELECT 'county', county, period, COUNT(DISTINCT customer_id) FROM periods WHERE period IS NOT NULL GROUP BY county, period
UNION ALL SELECT 'location', location_id, period, COUNT(DISTINCT customer_id) FROM periods WHERE period IS NOT NULL GROUP BY location_id, period"""


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them buy
    in each month after it, up to the month of the latest sale.

    Sales are reduced to customers and months first. A customer's first month
    is joined to these rows, of which each customer has at most one a month.
    """
    month = F.trunc("order_date", "month")
    months = sales.groupBy("customer_id", month.alias("month")).agg(F.sum("line_sales").alias("sales"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.join(first, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("sales").alias("sales"))
    last = sales.agg(F.trunc(F.max("order_date"), "month").alias("last"))
    every = first.groupBy("cohort_month").agg(F.count("*").alias("customers")).crossJoin(F.broadcast(last)).select(
        "cohort_month", "customers", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"))
    return every.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "customers", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        ratio(F.coalesce("active_customers", F.lit(0)), "customers").alias("retention"),
        F.coalesce("sales", F.lit(0)).cast("decimal(38,4)").alias("sales"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers won in each month keep buying, and what they spend."""
    return cohort_retention(analysed(spark, folder))


CUSTOMER_COHORT_RETENTION_SQL = ANALYSED_SALES_SQL + """,
f AS (SELECT customer_id, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS cohort_month FROM analysed GROUP BY 1),
c AS (SELECT cohort_month, COUNT(*) AS customers FROM f GROUP BY 1),
n AS (SELECT cohort_month, customers, CAST(unnest(range(0, datediff('month', cohort_month, (SELECT MAX(order_date) FROM analysed)) + 1)) AS INTEGER)
             AS months_since FROM c),
s AS (SELECT cohort_month, datediff('month', cohort_month, order_date) AS months_since, COUNT(DISTINCT customer_id) AS active, SUM(line_sales) AS sales
      FROM analysed JOIN f USING (customer_id) GROUP BY ALL)
SELECT n.cohort_month, n.months_since, n.customers, COALESCE(s.active, 0) AS active_customers,
       COALESCE(s.active, 0) / CAST(n.customers AS DOUBLE) AS retention, CAST(COALESCE(s.sales, 0) AS DECIMAL(38,4)) AS sales
FROM n LEFT JOIN s ON s.cohort_month = n.cohort_month AND s.months_since = n.months_since"""


def pairs_of_baskets(baskets: DataFrame) -> DataFrame:
    """Every pair of products that someone bought both of, from ``baskets``:
    sorted arrays ``basket`` of different products and how many ``customers``
    bought just these.

    A basket is paired product by product, so that no row holds all its pairs,
    and pairs are counted before they leave their task.
    """
    single = baskets.select("customers", F.explode("basket").alias("product")).groupBy("product").agg(F.sum("customers").alias("customers"))
    total = baskets.agg(F.sum("customers").alias("total"))
    first = baskets.select("customers", "basket", F.posexplode("basket").alias("at", "product_a"))
    both = first.select("customers", "product_a", F.explode(F.expr("slice(basket, at + 2, size(basket))")).alias("product_b")).groupBy(
        "product_a", "product_b").agg(F.sum("customers").alias("customers_both"))
    return both.join(single.toDF("product_a", "customers_a"), "product_a").join(single.toDF("product_b", "customers_b"), "product_b").crossJoin(
        F.broadcast(total)).select(  # one row
        "product_a", "product_b", "customers_a", "customers_b", "customers_both",
        (F.col("customers_both").cast("double") * F.col("total") / (F.col("customers_a").cast("double") * F.col("customers_b"))).alias("lift"))


def product_pairs_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Which products the same customers buy, and how much more often than if
    they chose independently (``lift``), to find bundles for weak sellers.

    Sales shrink to one basket per customer, at most as long as the product
    list, and customers with equal baskets to one row.
    """
    baskets = analysed(spark, folder).groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
    return pairs_of_baskets(written_once(baskets.groupBy("basket").agg(F.count("*").alias("customers")), "baskets"))


PRODUCT_PAIRS_BY_CUSTOMER_SQL = ANALYSED_SALES_SQL + """,
bought AS (SELECT DISTINCT customer_id, product_id FROM analysed),
n AS (SELECT product_id, COUNT(*) AS customers FROM bought GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS customers_both
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, a.customers AS customers_a, b.customers AS customers_b, customers_both,
       CAST(customers_both AS DOUBLE) * (SELECT COUNT(DISTINCT customer_id) FROM analysed) / (CAST(a.customers AS DOUBLE) * b.customers) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b"""
