"""Period comparisons, to-date totals, moving averages and spikes.

All of these order or shift days and months. The fact is first reduced to
daily or monthly totals (a partial aggregate per task, then one row per day),
so every window and self-join here works on calendar-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.numbers import change_rate, growth, ratio
from starledger.operators import aggregates as agg
from starledger.operators import timeseries as ts
from starledger.plans.common import ANALYSED_SALES_SQL, analysed, tables


def yoy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Last complete year on the one before, and year to date against the same
    window one and two years back (window = up to the latest sale's month-day)."""
    a = analysed(spark, folder)
    last = a.agg(F.max("order_date").alias("_l"))
    x = a.crossJoin(F.broadcast(last)).select(
        "line_sales",
        (F.col("year") - F.year("_l")).alias("_back"),
        (F.month("order_date") * 100 + F.dayofmonth("order_date") <= F.month("_l") * 100 + F.dayofmonth("_l")).alias(
            "_in_window"
        ),
    )

    def s(back: int, window: bool):
        cond = F.col("_back") == -back
        if window:
            cond = cond & F.col("_in_window")
        return F.coalesce(F.sum(F.when(cond, F.col("line_sales"))), agg.zero_money())

    sums = x.agg(
        s(1, False).alias("s1"), s(2, False).alias("s2"),
        s(0, True).alias("w0"), s(1, True).alias("w1"), s(2, True).alias("w2"),
    )
    return sums.select(
        change_rate("s1", "s2").alias("full_year_growth"),
        change_rate("w0", "w1").alias("ytd_vs_prior"),
        change_rate("w0", "w2").alias("ytd_vs_two_back"),
    )


YOY_SUMMARY_SQL = ANALYSED_SALES_SQL + """,
l AS (SELECT MAX(order_date) AS d FROM analysed),
x AS (
    SELECT a.line_sales, a.year - year(l.d) AS back,
           month(a.order_date) * 100 + day(a.order_date) <= month(l.d) * 100 + day(l.d) AS in_window
    FROM analysed a, l
),
s AS (
    SELECT CAST(COALESCE(SUM(CASE WHEN back = -1 THEN line_sales END), 0) AS DOUBLE) AS s1,
           CAST(COALESCE(SUM(CASE WHEN back = -2 THEN line_sales END), 0) AS DOUBLE) AS s2,
           CAST(COALESCE(SUM(CASE WHEN back = 0 AND in_window THEN line_sales END), 0) AS DOUBLE) AS w0,
           CAST(COALESCE(SUM(CASE WHEN back = -1 AND in_window THEN line_sales END), 0) AS DOUBLE) AS w1,
           CAST(COALESCE(SUM(CASE WHEN back = -2 AND in_window THEN line_sales END), 0) AS DOUBLE) AS w2
    FROM x
)
SELECT (s1 - s2) / NULLIF(s2, 0) AS full_year_growth, (w0 - w1) / NULLIF(w1, 0) AS ytd_vs_prior,
       (w0 - w2) / NULLIF(w2, 0) AS ytd_vs_two_back
FROM s"""


def prior_year_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales next to the same month a year earlier, like for like in
    the partial last month."""
    return ts.prior_year_months(analysed(spark, folder))


PRIOR_YEAR_MONTHLY_SALES_SQL = ANALYSED_SALES_SQL + """,
b AS (SELECT CAST(date_trunc('year', MIN(order_date)) AS DATE) AS first, MAX(order_date) AS last FROM analysed),
months AS (
    SELECT CAST(m AS DATE) AS m FROM b, generate_series(CAST(b.first AS TIMESTAMP),
        CAST(date_trunc('month', b.last) AS TIMESTAMP), INTERVAL 1 MONTH) AS t(m)
),
cur AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, SUM(line_sales) AS v FROM analysed GROUP BY 1),
pri AS (
    SELECT CAST(date_trunc('month', a.order_date) + INTERVAL 12 MONTH AS DATE) AS m, SUM(a.line_sales) AS v
    FROM analysed a, b
    WHERE CAST(date_trunc('month', a.order_date) + INTERVAL 12 MONTH AS DATE) <> CAST(date_trunc('month', b.last) AS DATE)
       OR day(a.order_date) <= day(b.last)
    GROUP BY 1
)
SELECT CAST(year(months.m) AS INTEGER) AS year, CAST(month(months.m) AS INTEGER) AS month,
       CAST(cur.v AS DECIMAL(38,4)) AS current_sales, CAST(pri.v AS DECIMAL(38,4)) AS prior_sales,
       CAST(COALESCE(cur.v, 0) - pri.v AS DECIMAL(38,4)) AS growth_abs,
       CAST(COALESCE(cur.v, 0) - pri.v AS DOUBLE) / NULLIF(CAST(pri.v AS DOUBLE), 0) AS growth_pct
FROM months LEFT JOIN cur ON cur.m = months.m LEFT JOIN pri ON pri.m = months.m"""

_CALENDAR_SQL = """,
b AS (SELECT CAST(date_trunc('year', MIN(order_date)) AS DATE) AS first, MAX(order_date) AS last FROM analysed),
cal AS (SELECT CAST(d AS DATE) AS date FROM b, generate_series(CAST(b.first AS TIMESTAMP), CAST(b.last AS TIMESTAMP),
        INTERVAL 1 DAY) AS t(d)),
daily AS (SELECT order_date AS date, SUM(line_sales) AS v FROM analysed GROUP BY order_date),
spine AS (SELECT cal.date, CAST(COALESCE(daily.v, 0) AS DECIMAL(38,4)) AS daily_sales, daily.v AS raw
          FROM cal LEFT JOIN daily ON daily.date = cal.date)"""


def to_date_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales with month-to-date and year-to-date totals on the calendar."""
    return ts.to_date_totals(analysed(spark, folder))


TO_DATE_SALES_SQL = ANALYSED_SALES_SQL + _CALENDAR_SQL + """
SELECT date, daily_sales,
       CAST(SUM(daily_sales) OVER (PARTITION BY year(date), month(date) ORDER BY date) AS DECIMAL(38,4)) AS mtd_sales,
       CAST(SUM(daily_sales) OVER (PARTITION BY year(date) ORDER BY date) AS DECIMAL(38,4)) AS ytd_sales
FROM spine"""


def ytd_vs_prior_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Year to date on each day against year to date a year earlier."""
    return ts.ytd_against_prior(analysed(spark, folder))


YTD_VS_PRIOR_YTD_SQL = ANALYSED_SALES_SQL + _CALENDAR_SQL + """,
ytd AS (SELECT date, CAST(SUM(daily_sales) OVER (PARTITION BY year(date) ORDER BY date) AS DECIMAL(38,4)) AS ytd_sales
        FROM spine),
shifted AS (
    SELECT date, ytd_sales,
           CASE WHEN date = last_day(date) THEN last_day(CAST(date - INTERVAL 12 MONTH AS DATE))
                ELSE CAST(date - INTERVAL 12 MONTH AS DATE) END AS prior_date
    FROM ytd
)
SELECT s.date, s.ytd_sales, p.ytd_sales AS prior_ytd_sales,
       CAST(s.ytd_sales AS DOUBLE) / NULLIF(CAST(p.ytd_sales AS DOUBLE), 0) - 1 AS growth
FROM shifted s LEFT JOIN ytd p ON p.date = s.prior_date"""


def salesperson_growth(a: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Growth of each salesperson from the second-last to the last complete year."""
    last = a.agg(F.year(F.max("order_date")).alias("_y"))
    complete = a.crossJoin(F.broadcast(last)).where(F.col("year") < F.col("_y"))
    years = complete.select("year").distinct().orderBy(F.col("year").desc()).limit(2)
    pair = years.agg(F.max("year").alias("_b"), F.min("year").alias("_a"))
    pair = pair.select(F.col("_b"), F.when(F.col("_a") != F.col("_b"), F.col("_a")).alias("_a"))
    sums = (
        complete.crossJoin(F.broadcast(pair))
        .groupBy("salesperson_id")
        .agg(
            F.sum(F.when(F.col("year") == F.col("_a"), F.col("line_sales"))).cast("decimal(38,4)").alias("sales_a"),
            F.sum(F.when(F.col("year") == F.col("_b"), F.col("line_sales"))).cast("decimal(38,4)").alias("sales_b"),
        )
        .where(F.col("sales_a").isNotNull() | F.col("sales_b").isNotNull())
    )
    g = growth("sales_b", "sales_a")
    return sums.join(salespeople.select("salesperson_id", "salesperson_name"), "salesperson_id", "left").select(
        "salesperson_id", "salesperson_name", "sales_a", "sales_b", g.alias("growth"), (g > 0).alias("grew")
    )


def salesperson_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth per salesperson between the last two complete years, with a grew flag."""
    return salesperson_growth(analysed(spark, folder), tables(spark, folder).salespeople)


# Per-salesperson sales in the last two complete years and the growth between them.
SALESPERSON_GROWTH_CTE = ANALYSED_SALES_SQL + """,
ly AS (SELECT year(MAX(order_date)) AS y FROM analysed),
yrs AS (SELECT DISTINCT year FROM analysed, ly WHERE year < ly.y ORDER BY year DESC LIMIT 2),
pair AS (SELECT MAX(year) AS b, CASE WHEN MIN(year) <> MAX(year) THEN MIN(year) END AS a FROM yrs),
sums AS (
    SELECT salesperson_id, ANY_VALUE(salesperson_name) AS salesperson_name,
           CAST(SUM(CASE WHEN year = pair.a THEN line_sales END) AS DECIMAL(38,4)) AS sales_a,
           CAST(SUM(CASE WHEN year = pair.b THEN line_sales END) AS DECIMAL(38,4)) AS sales_b
    FROM analysed, pair GROUP BY salesperson_id
),
growth AS (
    SELECT salesperson_id, salesperson_name, sales_a, sales_b,
           CAST(sales_b AS DOUBLE) / NULLIF(CAST(sales_a AS DOUBLE), 0) - 1 AS growth,
           CAST(sales_b AS DOUBLE) / NULLIF(CAST(sales_a AS DOUBLE), 0) - 1 > 0 AS grew
    FROM sums WHERE sales_a IS NOT NULL OR sales_b IS NOT NULL
)"""

SALESPERSON_YOY_GROWTH_SQL = SALESPERSON_GROWTH_CTE + "\nSELECT * FROM growth"


def monthly_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month of year with the years side by side."""
    from starledger.plans.measures import sales_years

    years = sales_years(spark, folder)
    out = agg.year_pivot(analysed(spark, folder), "month", years)
    return out.select("month", *[f"sales_{y}" for y in years])


MONTHLY_SALES_BY_YEAR_SQL = ANALYSED_SALES_SQL + """
SELECT month,
       CAST(SUM(CASE WHEN year = 2022 THEN line_sales END) AS DECIMAL(38,4)) AS sales_2022,
       CAST(SUM(CASE WHEN year = 2023 THEN line_sales END) AS DECIMAL(38,4)) AS sales_2023,
       CAST(SUM(CASE WHEN year = 2024 THEN line_sales END) AS DECIMAL(38,4)) AS sales_2024
FROM analysed GROUP BY month"""


def orders_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and margin per year, with growth in orders on the year before."""
    per = agg.group_measures(analysed(spark, folder), ["year"])
    prev = per.select((F.col("year") + 1).alias("year"), F.col("orders").alias("_prev"))
    return per.join(prev, "year", "left").select(
        "year",
        "orders",
        ratio("profit", "sales").alias("margin"),
        growth("orders", "_prev").alias("orders_growth"),
    )


ORDERS_YOY_SQL = ANALYSED_SALES_SQL + """,
y AS (SELECT year, COUNT(DISTINCT order_id) AS orders, SUM(profit) AS p, SUM(line_sales) AS s FROM analysed GROUP BY year)
SELECT y.year, y.orders, CAST(y.p AS DOUBLE) / NULLIF(CAST(y.s AS DOUBLE), 0) AS margin,
       CAST(y.orders AS DOUBLE) / NULLIF(CAST(p.orders AS DOUBLE), 0) - 1 AS orders_growth
FROM y LEFT JOIN y p ON p.year = y.year - 1"""

LAST_N_DAYS = (7, 14, 30, 90, 180, 360)


def last_n_days_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and orders over the last 7 to 360 days of data.

    One conditional aggregate computes every window in a single pass; the
    result is then stacked into one row per window. The analysed sales hold
    one row per order id, so orders are counted as rows.
    """
    a = analysed(spark, folder)
    last = a.agg(F.max("order_date").alias("_l"))
    aged = a.crossJoin(F.broadcast(last)).withColumn("_age", F.datediff("_l", "order_date"))
    cols = []
    for n in LAST_N_DAYS:
        inside = F.col("_age") < n
        cols += [
            F.coalesce(F.sum(F.when(inside, F.col("line_sales"))), agg.zero_money()).alias(f"s{n}"),
            F.coalesce(F.sum(F.when(inside, F.col("profit"))), agg.zero_money()).alias(f"p{n}"),
            F.count_if(inside).alias(f"o{n}"),
        ]
    wide = aged.agg(*cols)
    rows = F.array(*[
        F.struct(
            F.lit(n).alias("days"),
            F.col(f"s{n}").cast("decimal(38,4)").alias("sales"),
            F.col(f"p{n}").cast("decimal(38,4)").alias("profit"),
            F.col(f"o{n}").cast("bigint").alias("orders"),
        )
        for n in LAST_N_DAYS
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


LAST_N_DAYS_MEASURES_SQL = ANALYSED_SALES_SQL + """,
l AS (SELECT MAX(order_date) AS d FROM analysed),
n AS (SELECT CAST(unnest([7, 14, 30, 90, 180, 360]) AS INTEGER) AS days)
SELECT n.days, CAST(COALESCE(SUM(a.line_sales), 0) AS DECIMAL(38,4)) AS sales,
       CAST(COALESCE(SUM(a.profit), 0) AS DECIMAL(38,4)) AS profit, COUNT(DISTINCT a.order_id) AS orders
FROM n CROSS JOIN l LEFT JOIN analysed a ON (l.d - a.order_date) < n.days
GROUP BY n.days"""


def running_total_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative sales from the first sale day, one row per day with sales."""
    return ts.running_total(analysed(spark, folder))


RUNNING_TOTAL_DAILY_SQL = ANALYSED_SALES_SQL + """,
d AS (SELECT order_date, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS daily_sales FROM analysed GROUP BY order_date)
SELECT order_date, daily_sales, CAST(SUM(daily_sales) OVER (ORDER BY order_date) AS DECIMAL(38,4)) AS running_total
FROM d"""


def moving_avg_30_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-point moving average over the days that had sales."""
    daily = agg.daily_totals(analysed(spark, folder))
    return ts.moving_avg_rows(daily, "order_date", "daily_sales", 30, "ma30")


MOVING_AVG_30_ROWS_SQL = ANALYSED_SALES_SQL + """,
d AS (SELECT order_date, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS daily_sales FROM analysed GROUP BY order_date)
SELECT order_date, daily_sales,
       CASE WHEN COUNT(*) OVER w = 30 THEN AVG(CAST(daily_sales AS DOUBLE)) OVER w END AS ma30
FROM d WINDOW w AS (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""


def moving_avg_30_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sales over the last thirty calendar days, days with sales only."""
    return ts.moving_avg_calendar_days(analysed(spark, folder), 30)


MOVING_AVG_30_DAYS_SQL = ANALYSED_SALES_SQL + _CALENDAR_SQL + """,
m AS (SELECT date, AVG(CAST(raw AS DOUBLE)) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30
      FROM spine)
SELECT date, ma30 FROM m WHERE ma30 IS NOT NULL"""


def moving_avg_3_months(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month moving average of monthly totals, months with sales only."""
    a = analysed(spark, folder)
    monthly = a.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("monthly_sales")
    )
    return ts.moving_avg_rows(monthly, "month_start", "monthly_sales", 3, "ma3")


MOVING_AVG_3_MONTHS_SQL = ANALYSED_SALES_SQL + """,
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
             CAST(SUM(line_sales) AS DECIMAL(38,4)) AS monthly_sales FROM analysed GROUP BY 1)
SELECT month_start, monthly_sales,
       CASE WHEN COUNT(*) OVER w = 3 THEN AVG(CAST(monthly_sales AS DOUBLE)) OVER w END AS ma3
FROM m WINDOW w AS (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""


def moving_daily_avg_3_months(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sales over the three months ending at each month's last day."""
    return ts.moving_daily_avg_months(analysed(spark, folder), 3)


MOVING_DAILY_AVG_3_MONTHS_SQL = ANALYSED_SALES_SQL + """,
b AS (SELECT CAST(date_trunc('year', MIN(order_date)) AS DATE) AS first, MAX(order_date) AS last FROM analysed),
months AS (
    SELECT CAST(m AS DATE) AS month_start, LEAST(last_day(CAST(m AS DATE)), b.last) AS e
    FROM b, generate_series(CAST(b.first AS TIMESTAMP), CAST(date_trunc('month', b.last) AS TIMESTAMP),
         INTERVAL 1 MONTH) AS t(m)
),
daily AS (SELECT order_date, SUM(line_sales) AS v FROM analysed GROUP BY order_date)
SELECT months.month_start, AVG(CAST(daily.v AS DOUBLE)) AS daily_avg_3m
FROM months JOIN daily
  ON daily.order_date <= months.e AND daily.order_date >= CAST(months.e + INTERVAL 1 DAY - INTERVAL 3 MONTH AS DATE)
GROUP BY months.month_start"""


def spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days with sales flagged when they sold more than twice the mean day."""
    return ts.spike_flags(analysed(spark, folder))


SPIKE_DAYS_SQL = ANALYSED_SALES_SQL + """,
d AS (SELECT order_date, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS daily_sales FROM analysed GROUP BY order_date)
SELECT order_date, daily_sales, daily_sales * (SELECT COUNT(*) FROM d) > 2 * (SELECT SUM(daily_sales) FROM d) AS is_spike
FROM d"""
