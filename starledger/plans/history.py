"""Sales as the fact held them in the past, and sales still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.operators.clean import complete_rows
from starledger.plans.common import ANALYSED_SALES_SQL, analysed, tables
from starledger.schemas import ORDER_COLUMNS, PROVENANCE_COLUMNS


def restated_sales(sales_orders: DataFrame) -> DataFrame:
    """Each month's orders and sales as they stood at every month end.

    The fact keeps an order's first row by place among those that have
    arrived, so a late row can replace it. Rows are reduced to one per order
    and month of arrival; each order then gives only its changes: the row that
    comes into force, and the one it replaces. Adding these up month by month
    takes a table the size of the calendar.
    """
    arrived = F.trunc("loaded_at", "month")
    version = F.struct(*PROVENANCE_COLUMNS, F.trunc("order_date", "month").alias("order_month"),
                       (F.col("quantity") * F.col("price")).cast("decimal(38,4)").alias("sales"))
    monthly = complete_rows(sales_orders).groupBy("order_id", arrived.alias("as_of")).agg(F.min(version).alias("row"))
    past = Window.partitionBy("order_id").orderBy("as_of")
    held = monthly.withColumn("now", F.min("row").over(past)).withColumn("before", F.lag("now").over(past))
    new = F.array(F.struct(F.lit(1).alias("orders"), "now.order_month", "now.sales"))
    old = F.array(F.struct(F.lit(-1).alias("orders"), "before.order_month", (-F.col("before.sales")).cast("decimal(38,4)").alias("sales")))
    changes = held.where("before IS NULL OR now != before").select(
        "as_of", F.inline(F.when(F.col("before").isNull(), new).otherwise(F.concat(new, old)))).groupBy("as_of", "order_month").agg(
        F.sum("orders").alias("orders"), F.sum("sales").alias("change"))
    # Month ends come from the arrivals of all complete rows; order months from the changes.
    ends = monthly.agg(F.min("as_of").alias("first"), F.max("as_of").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("as_of"))
    so_far = Window.partitionBy("order_month").orderBy("as_of")
    zero = F.lit(0).cast("decimal(38,4)")
    every = ends.crossJoin(F.broadcast(changes.select("order_month").distinct())).join(changes, ["as_of", "order_month"], "left").select(
        "as_of", "order_month", F.coalesce("change", zero).cast("decimal(38,4)").alias("change"),
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("change").over(so_far), zero).cast("decimal(38,4)").alias("sales"))
    return every.withColumn("_earlier", F.lag("orders", 1, 0).over(so_far)).where("orders > 0 OR _earlier > 0").select(
        F.last_day("as_of").alias("as_of"), "order_month", "orders", "sales", "change")


def monthly_sales_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's sales as the fact held them at every month end."""
    return restated_sales(tables(spark, folder).sales_orders)


MONTHLY_SALES_AS_REPORTED_SQL = f"""
WITH complete AS (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS arrived FROM sales_orders
                  WHERE {' AND '.join(f"{c} IS NOT NULL" for c in ORDER_COLUMNS)}),
ends AS (SELECT CAST(unnest(generate_series(MIN(arrived), CAST(MAX(arrived) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS e FROM complete),
held AS (SELECT e, order_date, quantity * price AS sales FROM ends JOIN complete ON arrived <= e
         QUALIFY row_number() OVER (PARTITION BY e, order_id ORDER BY sheet, source_file, row_no) = 1),
m AS (SELECT e, CAST(date_trunc('month', order_date) AS DATE) AS order_month, COUNT(*) AS orders, SUM(sales) AS sales FROM held GROUP BY ALL)
SELECT last_day(ends.e) AS as_of, COALESCE(n.order_month, b.order_month) AS order_month, COALESCE(n.orders, 0) AS orders,
       CAST(COALESCE(n.sales, 0) AS DECIMAL(38,4)) AS sales, CAST(COALESCE(n.sales, 0) - COALESCE(b.sales, 0) AS DECIMAL(38,4)) AS change
FROM (SELECT e, order_month FROM m UNION SELECT CAST(e + INTERVAL 1 MONTH AS DATE), order_month FROM m) k
JOIN ends ON ends.e = k.e LEFT JOIN m n ON n.e = k.e AND n.order_month = k.order_month
LEFT JOIN m b ON b.e = k.e - INTERVAL 1 MONTH AND b.order_month = k.order_month"""


def forecast_sales(sales: DataFrame, locations: DataFrame, tested: int = 3) -> DataFrame:
    """Expected sales per location and month to the end of the latest sale's
    year, with the ``tested`` latest complete months forecast from earlier
    sales only.

    A location's expected month is its mean monthly sales of the last year
    known then, times the month's seasonal share: how that month of the year
    compared with the average month over all locations in the complete years
    known then. All steps after the first work on locations and months.
    """
    month = F.trunc("order_date", "month")
    actual = sales.groupBy("location_id", month.alias("month")).agg(F.sum("line_sales").alias("actual"))
    bounds = sales.agg(F.trunc(F.min("order_date"), "month").alias("first"), F.trunc(F.max("order_date"), "month").alias("last"))
    # Months from the last sale's on are forecast from all complete months, tested ones from those before them.
    begin = F.add_months("last", -tested)
    targets = bounds.where("last IS NOT NULL").select("first", F.explode(F.sequence(
        begin, F.make_date(F.year("last"), F.lit(12), F.lit(1)), F.expr("interval 1 month"))).alias("month"), "last", begin.alias("begin")).withColumn(
        "known", F.when(F.col("month") < F.col("last"), F.col("begin")).otherwise(F.col("last")))
    horizons = targets.select("first", "known").distinct()
    past = actual.withColumnRenamed("month", "past").join(F.broadcast(horizons), F.col("past") < F.col("known"))
    span = F.least(F.months_between("known", "first"), F.lit(12))
    recent = past.where(F.col("past") >= F.add_months("known", -12)).groupBy("location_id", "known", span.alias("span")).agg(F.sum("actual").alias("_sum"))
    means = recent.select("location_id", "known", (F.col("_sum").cast("double") / F.col("span")).alias("mean"))
    whole = past.where(F.col("past") >= F.add_months("known", -12 * 2)).groupBy("known", "past").agg(F.sum("actual").cast("double").alias("total"))
    average = F.avg("total").over(Window.partitionBy("known"))
    season = whole.withColumn("share", F.col("total") / F.when(average > 0, average)).groupBy(
        "known", F.month("past").alias("of_year")).agg(F.avg("share").alias("share"))
    rows = locations.select("location_id").crossJoin(F.broadcast(targets)).withColumn("of_year", F.month("month"))
    expected = F.greatest(F.coalesce(F.col("mean") * F.coalesce("share", F.lit(1.0)), F.lit(0.0)), F.lit(0.0))
    return rows.join(means, ["location_id", "known"], "left").join(season, ["known", "of_year"], "left").join(
        actual, ["location_id", "month"], "left").select(
        "location_id", "month", expected.alias("forecast"),
        F.when(F.col("month") < F.col("last"), F.coalesce("actual", F.lit(0))).cast("decimal(38,4)").alias("actual"))


def sales_forecast_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's expected sales to the end of the partial year, and what
    the same forecast would have said of the latest complete months."""
    return forecast_sales(analysed(spark, folder), tables(spark, folder).locations)


# Error of forecasting each location's mean monthly sales before the three latest complete months.
MEAN_FORECAST_ERROR_SQL = ANALYSED_SALES_SQL + """,
b AS (SELECT date_trunc('month', MIN(order_date)) AS first, date_trunc('month', MAX(order_date)) AS last FROM analysed),
t AS (SELECT location_id, m, last - INTERVAL 3 MONTH AS begin, first FROM locations, b, range(last - INTERVAL 3 MONTH, last, INTERVAL 1 MONTH) AS r(m))
SELECT SUM(ABS(COALESCE((SELECT SUM(line_sales) FROM analysed a WHERE a.location_id = t.location_id AND date_trunc('month', order_date) = m), 0)
     - COALESCE((SELECT SUM(line_sales) FROM analysed a WHERE a.location_id = t.location_id AND order_date < begin), 0) / datediff('month', first, begin)))
FROM t"""
