"""Top and bottom lists, Pareto analysis, tie-aware shares and product screens.

Members are grouped by id and labelled afterwards. Top-k lists break ties by
id ascending, so every list is deterministic; tie-keeping variants are
separate jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import bands
from starledger.functions.numbers import ratio
from starledger.operators import aggregates as agg
from starledger.operators import ranking
from starledger.operators.members import master_members, per_member
from starledger.operators.model import customer_label
from starledger.plans.common import ANALYSED_SALES_SQL, analysed, tables
from starledger.plans.periods import LAST_N_DAYS, SALESPERSON_GROWTH_CTE, salesperson_growth
from starledger.session import written_once


def _product_measures(spark: SparkSession, folder: str) -> DataFrame:
    return agg.group_measures(analysed(spark, folder), ["product_id"])


def _product_names(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).products.select("product_id", "product_name")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten products by sales, top ten by profit and top five by units."""
    per = _product_measures(spark, folder)
    tops = ranking.top_n_by_metrics(per, "product_id", {"sales": 10, "profit": 10, "quantity": 5})
    return tops.join(_product_names(spark, folder), "product_id", "left").select(
        "metric", "position", "product_id", "product_name", "value"
    )


def _top_sql(select_key: str, metrics: dict[str, int], from_: str) -> str:
    parts = []
    for metric, n in metrics.items():
        parts.append(
            f"SELECT * FROM (SELECT '{metric}' AS metric, "
            f"CAST(ROW_NUMBER() OVER (ORDER BY {metric} DESC, key ASC) AS INTEGER) AS position, "
            f"{select_key}, CAST({metric} AS DECIMAL(38,4)) AS value FROM {from_}) WHERE position <= {n}"
        )
    return "\nUNION ALL\n".join(parts)


TOP_PRODUCTS_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT product_id AS key, product_id, ANY_VALUE(product_name) AS product_name,
               SUM(line_sales) AS sales, SUM(profit) AS profit, SUM(quantity) AS quantity
        FROM analysed GROUP BY product_id)
""" + _top_sql("product_id, product_name", {"sales": 10, "profit": 10, "quantity": 5}, "per")


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten customers by sales and top five by profit, told apart by id."""
    per = agg.group_measures(analysed(spark, folder), ["customer_id"])
    tops = ranking.top_n_by_metrics(per, "customer_id", {"sales": 10, "profit": 5})
    labels = tables(spark, folder).customers.dropDuplicates(["customer_id"]).select(
        "customer_id", customer_label().alias("customer_label")
    )
    return tops.join(labels, "customer_id", "left").select(
        "metric", "position", "customer_id", "customer_label", "value"
    )


TOP_CUSTOMERS_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT customer_id AS key, customer_id, ANY_VALUE(customer_label) AS customer_label,
               SUM(line_sales) AS sales, SUM(profit) AS profit
        FROM analysed GROUP BY customer_id)
""" + _top_sql("customer_id, customer_label", {"sales": 10, "profit": 5}, "per")


def top_salespeople(spark: SparkSession, folder: str) -> DataFrame:
    """Top fifteen salespeople by sales, top three by profit and by orders."""
    per = agg.group_measures(analysed(spark, folder), ["salesperson_id"])
    tops = ranking.top_n_by_metrics(per, "salesperson_id", {"sales": 15, "profit": 3, "orders": 3})
    names = tables(spark, folder).salespeople.select("salesperson_id", "salesperson_name")
    return tops.join(names, "salesperson_id", "left").select(
        "metric", "position", "salesperson_id", "salesperson_name", "value"
    )


TOP_SALESPEOPLE_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT salesperson_id AS key, salesperson_id, ANY_VALUE(salesperson_name) AS salesperson_name,
               SUM(line_sales) AS sales, SUM(profit) AS profit, COUNT(DISTINCT order_id) AS orders
        FROM analysed GROUP BY salesperson_id)
""" + _top_sql("salesperson_id, salesperson_name", {"sales": 15, "profit": 3, "orders": 3}, "per")


def _level_list(per: DataFrame, level: str, n: int, descending: bool) -> DataFrame:
    ranked = ranking.top_n(per, "sales", n, "member", descending=descending)
    return ranked.select(F.lit(level).alias("level"), "position", "member", "name", "sales")


def _members(a: DataFrame, key: str, name_col: str) -> DataFrame:
    return a.groupBy(F.col(key).alias("member")).agg(
        F.first(name_col).alias("name"), F.sum("line_sales").cast("decimal(38,4)").alias("sales")
    )


def top_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten counties and top fifteen locations by sales."""
    a = analysed(spark, folder)
    counties = _members(a, "county", "county")
    locs = _members(a, "location_id", "city")
    return _level_list(counties, "county", 10, True).unionByName(_level_list(locs, "location", 15, True))


def _level_sql(level: str, n: int, key: str, name: str, direction: str) -> str:
    return (
        f"SELECT * FROM (SELECT '{level}' AS level, "
        f"CAST(ROW_NUMBER() OVER (ORDER BY SUM(line_sales) {direction}, {key} ASC) AS INTEGER) AS position, "
        f"{key} AS member, ANY_VALUE({name}) AS name, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales "
        f"FROM analysed GROUP BY {key}) WHERE position <= {n}"
    )


TOP_TERRITORIES_SQL = ANALYSED_SALES_SQL + "\n" + _level_sql("county", 10, "county", "county", "DESC") + \
    "\nUNION ALL\n" + _level_sql("location", 15, "location_id", "city", "DESC")


def bottom_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten weakest locations and ten weakest products by sales."""
    a = analysed(spark, folder)
    locs = _members(a, "location_id", "city")
    prods = _members(a, "product_id", "product_name")
    return _level_list(locs, "location", 10, False).unionByName(_level_list(prods, "product", 10, False))


BOTTOM_SELLERS_SQL = ANALYSED_SALES_SQL + "\n" + _level_sql("location", 10, "location_id", "city", "ASC") + \
    "\nUNION ALL\n" + _level_sql("product", 10, "product_id", "product_name", "ASC")


def _with_margin(per: DataFrame) -> DataFrame:
    return per.withColumn("margin", ratio("profit", "sales"))


def _with_quotient(df: DataFrame, part: str, whole: str) -> DataFrame:
    """Adds ``_m``, which sorts as ``part / whole`` of two amounts of money
    does: the quotient by long division, twelve decimals at a time."""
    out = df.withColumns({"_rest": F.expr(f"cast({part} * 10000 as decimal(38,0))"),
                          "_by": F.expr(f"cast({whole} * 10000 as decimal(38,0))")})
    digits = ["_d0", "_d1", "_d2", "_d3"]
    for i, name in enumerate(digits):
        if i:
            out = out.withColumn("_rest", F.expr("cast(_rest * 1000000000000BD as decimal(38,0))"))
        out = out.withColumn("_left", F.expr("cast(_rest % _by as decimal(38,0))")).withColumn(
            name, F.expr("cast((_rest - _left) / _by as decimal(38,0))")).withColumn("_rest", F.col("_left"))
    return out.withColumn("_m", F.struct(*digits)).drop("_rest", "_by", "_left", *digits)


def lowest_margin_products(spark: SparkSession, folder: str) -> DataFrame:
    """The eight products with the lowest realised margin, compared by the
    first 36 decimals of the quotient, not by the rounded double."""
    per = _with_margin(_product_measures(spark, folder)).where((F.col("sales") != 0) & F.col("profit").isNotNull())
    low = ranking.top_n(_with_quotient(per, "profit", "sales"), "_m", 8, "product_id", descending=False)
    return low.join(_product_names(spark, folder), "product_id", "left").select(
        "position", "product_id", "product_name", "sales", "margin"
    )


LOWEST_MARGIN_PRODUCTS_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT product_id, ANY_VALUE(product_name) AS product_name, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales,
               SUM(profit) AS profit FROM analysed GROUP BY product_id HAVING SUM(line_sales) <> 0 AND SUM(profit) IS NOT NULL)
SELECT * FROM (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE), 12), product_id)
                AS INTEGER) AS position,
           product_id, product_name, sales, CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE) AS margin
    FROM per
) WHERE position <= 8"""


def top_n_products_with_ties(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Products whose dense sales rank is within ``n`` (5 to 25), ties kept,
    with their combined sales."""
    if not 5 <= n <= 25:
        raise ValueError("n must be between 5 and 25")
    per = _product_measures(spark, folder).select("product_id", "sales")
    ranked = agg.with_dense_rank(per, "sales", "sales_rank").where(F.col("sales_rank") <= n)
    total = ranked.agg(F.sum("sales").cast("decimal(38,4)").alias("top_n_sales"))
    return ranked.crossJoin(F.broadcast(total)).select("product_id", "sales", "sales_rank", "top_n_sales")


TOP_N_PRODUCTS_WITH_TIES_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT product_id, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales FROM analysed GROUP BY product_id),
r AS (SELECT product_id, sales, CAST(DENSE_RANK() OVER (ORDER BY sales DESC) AS INTEGER) AS sales_rank FROM per)
SELECT product_id, sales, sales_rank, CAST(SUM(sales) OVER () AS DECIMAL(38,4)) AS top_n_sales
FROM r WHERE sales_rank <= 10"""


def top_ten_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all sales held by the ten largest customers, with and without
    ties at tenth place.

    Both are distributed: the ten largest come from a top-k, and the tied
    variant keeps every customer selling at least the tenth-largest amount.
    """
    per = analysed(spark, folder).groupBy("customer_id").agg(F.sum("line_sales").alias("sales"))
    total = per.agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").alias("_t"))
    top = ranking.top_n(per, "sales", 10, "customer_id").agg(F.sum("sales").alias("_top"))
    threshold = ranking.nth_largest_threshold(per, "sales", 10)
    tied = per.crossJoin(F.broadcast(threshold)).where(F.col("sales") >= F.col("_threshold")).agg(
        F.sum("sales").alias("_tied")
    )
    return total.crossJoin(top).crossJoin(tied).select(
        "customers",
        ratio("_top", "_t").alias("top_ten_share"),
        ratio("_tied", "_t").alias("top_ten_share_with_ties"),
    )


TOP_TEN_CUSTOMER_SHARE_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT customer_id, SUM(line_sales) AS sales FROM analysed GROUP BY customer_id),
r AS (SELECT sales, ROW_NUMBER() OVER (ORDER BY sales DESC, customer_id) AS rn,
             RANK() OVER (ORDER BY sales DESC) AS rk FROM per)
SELECT COUNT(*) AS customers,
       CAST(SUM(CASE WHEN rn <= 10 THEN sales END) AS DOUBLE) / NULLIF(CAST(SUM(sales) AS DOUBLE), 0) AS top_ten_share,
       CAST(SUM(CASE WHEN rk <= 10 THEN sales END) AS DOUBLE) / NULLIF(CAST(SUM(sales) AS DOUBLE), 0) AS top_ten_share_with_ties
FROM r"""


def salesperson_improvers_decliners(spark: SparkSession, folder: str) -> DataFrame:
    """The three strongest and four weakest salespeople by growth."""
    g = salesperson_growth(analysed(spark, folder), tables(spark, folder).salespeople).where(
        F.col("growth").isNotNull()
    )
    best = ranking.top_n(g, "growth", 3, "salesperson_id", descending=True).withColumn("kind", F.lit("improver"))
    worst = ranking.top_n(g, "growth", 4, "salesperson_id", descending=False).withColumn("kind", F.lit("decliner"))
    cols = ["kind", "position", "salesperson_id", "salesperson_name", "growth"]
    return best.select(*cols).unionByName(worst.select(*cols))


SALESPERSON_IMPROVERS_DECLINERS_SQL = SALESPERSON_GROWTH_CTE + """,
g2 AS (SELECT * FROM growth WHERE growth IS NOT NULL)
SELECT * FROM (SELECT 'improver' AS kind, CAST(ROW_NUMBER() OVER (ORDER BY growth DESC, salesperson_id) AS INTEGER) AS position,
                      salesperson_id, salesperson_name, growth FROM g2) WHERE position <= 3
UNION ALL
SELECT * FROM (SELECT 'decliner' AS kind, CAST(ROW_NUMBER() OVER (ORDER BY growth ASC, salesperson_id) AS INTEGER) AS position,
                      salesperson_id, salesperson_name, growth FROM g2) WHERE position <= 4"""


def best_worst_months(spark: SparkSession, folder: str) -> DataFrame:
    """The three strongest and three weakest months of the year, complete years pooled."""
    full = agg.in_complete_years(analysed(spark, folder))
    per = full.groupBy("month").agg(F.sum("line_sales").cast("decimal(38,4)").alias("sales"))
    best = ranking.top_n(per, "sales", 3, "month", descending=True).withColumn("kind", F.lit("best"))
    worst = ranking.top_n(per, "sales", 3, "month", descending=False).withColumn("kind", F.lit("worst"))
    cols = ["kind", "position", "month", "sales"]
    return best.select(*cols).unionByName(worst.select(*cols))


BEST_WORST_MONTHS_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT month, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales FROM analysed
        WHERE year < (SELECT year(MAX(order_date)) FROM analysed) GROUP BY month)
SELECT * FROM (SELECT 'best' AS kind, CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, month) AS INTEGER) AS position,
                      month, sales FROM per) WHERE position <= 3
UNION ALL
SELECT * FROM (SELECT 'worst' AS kind, CAST(ROW_NUMBER() OVER (ORDER BY sales ASC, month) AS INTEGER) AS position,
                      month, sales FROM per) WHERE position <= 3"""


def biggest_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """The three days with the highest total sales."""
    daily = agg.daily_totals(analysed(spark, folder))
    return ranking.top_n(daily, "daily_sales", 3, "order_date").select("position", "order_date", "daily_sales")


BIGGEST_SALES_DAYS_SQL = ANALYSED_SALES_SQL + """
SELECT * FROM (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(line_sales) DESC, order_date) AS INTEGER) AS position,
           order_date, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS daily_sales
    FROM analysed GROUP BY order_date
) WHERE position <= 3"""


def high_sales_low_margin_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products selling above the median product with a margin below 20%,
    the margin test done exactly in decimal."""
    per = written_once(_with_margin(_product_measures(spark, folder)), "products")
    picked = per.where(F.col("sales") > F.lit(ranking.exact_median(per, "sales"))).where(
        F.col("profit") < F.col("sales") * F.lit(0.20).cast("decimal(3,2)"))
    return picked.join(_product_names(spark, folder), "product_id", "left").select(
        "product_id", "product_name", "sales", "margin"
    )


HIGH_SALES_LOW_MARGIN_PRODUCTS_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT product_id, ANY_VALUE(product_name) AS product_name, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales,
               SUM(profit) AS profit FROM analysed GROUP BY product_id)
SELECT product_id, product_name, sales, CAST(profit AS DOUBLE) / NULLIF(CAST(sales AS DOUBLE), 0) AS margin
FROM per
WHERE CAST(sales AS DOUBLE) > (SELECT MEDIAN(CAST(sales AS DOUBLE)) FROM per) AND profit < sales * 0.20"""


def high_sales_below_median_margin(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best sellers among products above median sales and below
    median margin."""
    per = written_once(_with_margin(_product_measures(spark, folder)), "products")
    picked = per.where((F.col("sales") > F.lit(ranking.exact_median(per, "sales")))
                       & (F.col("margin") < F.lit(ranking.exact_median(per, "margin"))))
    top = ranking.top_n(picked, "sales", 10, "product_id")
    return top.join(_product_names(spark, folder), "product_id", "left").select(
        "position", "product_id", "product_name", "sales", "margin"
    )


HIGH_SALES_BELOW_MEDIAN_MARGIN_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT product_id, ANY_VALUE(product_name) AS product_name, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales,
               CAST(SUM(profit) AS DOUBLE) / NULLIF(CAST(SUM(line_sales) AS DOUBLE), 0) AS margin
        FROM analysed GROUP BY product_id),
meds AS (SELECT MEDIAN(CAST(sales AS DOUBLE)) AS ms, MEDIAN(margin) AS mm FROM per)
SELECT * FROM (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, product_id) AS INTEGER) AS position,
           product_id, product_name, sales, margin
    FROM per, meds WHERE CAST(sales AS DOUBLE) > meds.ms AND margin < meds.mm
) WHERE position <= 10"""


def underpenetrated_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Of locations with more than 500,000 people, the four with the lowest
    sales per thousand residents."""
    per = analysed(spark, folder).groupBy("location_id").agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("sales")
    )
    locs = tables(spark, folder).locations.where(F.col("population") > 500000).select(
        "location_id", "city", "population"
    )
    scored = per.join(locs, "location_id").withColumn("per_1k", ratio("sales", "population") * 1000)
    low = ranking.top_n(scored, "per_1k", 4, "location_id", descending=False)
    return low.select("position", "location_id", "city", "population", "sales", "per_1k")


UNDERPENETRATED_CITIES_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT a.location_id, ANY_VALUE(l.city) AS city, ANY_VALUE(l.population) AS population,
               CAST(SUM(a.line_sales) AS DECIMAL(38,4)) AS sales
        FROM analysed a JOIN locations l ON l.location_id = a.location_id
        WHERE l.population > 500000 GROUP BY a.location_id),
s AS (SELECT *, CAST(sales AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 1000 AS per_1k FROM per)
SELECT * FROM (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY per_1k, location_id) AS INTEGER) AS position,
           location_id, city, population, sales, per_1k FROM s
) WHERE position <= 4"""


def product_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative share of sales by product, one step per product."""
    per = _product_measures(spark, folder).select("product_id", "sales")
    steps = ranking.running_share(per, "sales", "product_id")
    return steps.join(_product_names(spark, folder), "product_id", "left").select(
        "position", "product_id", "product_name", "sales", "cum_share"
    )


PRODUCT_PARETO_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT product_id, ANY_VALUE(product_name) AS product_name, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales
        FROM analysed GROUP BY product_id)
SELECT CAST(ROW_NUMBER() OVER w AS INTEGER) AS position, product_id, product_name, sales,
       CAST(SUM(sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / NULLIF(CAST(SUM(sales) OVER () AS DOUBLE), 0) AS cum_share
FROM per WINDOW w AS (ORDER BY sales DESC, product_id)"""


def product_pareto_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all sales held by products selling at least as much as each product."""
    per = _product_measures(spark, folder).select("product_id", "sales")
    shares = ranking.share_at_least(per, "sales")
    return shares.join(_product_names(spark, folder), "product_id", "left").select(
        "product_id", "product_name", "sales", "cum_share"
    )


PRODUCT_PARETO_WITH_TIES_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT product_id, ANY_VALUE(product_name) AS product_name, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales
        FROM analysed GROUP BY product_id)
SELECT product_id, product_name, sales,
       CAST(SUM(sales) OVER (ORDER BY sales DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / NULLIF(CAST(SUM(sales) OVER () AS DOUBLE), 0) AS cum_share
FROM per"""


def pareto_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """How many products make up 80% of sales, and the top-ten share.

    The 80% test compares cumulative sales with 0.8 x total in decimal.
    """
    per = _product_measures(spark, folder).select("product_id", "sales")
    steps = ranking.running_share(per, "sales", "product_id")
    out = steps.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("cum_value") <= F.col("_total") * F.lit(0.8).cast("decimal(2,1)")).alias("_within"),
        F.max_by("cum_share", F.when(F.col("position") <= 10, F.col("position"))).alias("top_ten_share"),
    )
    return out.select(
        "total_products",
        F.least(F.col("_within") + 1, F.col("total_products")).cast("bigint").alias("products_for_80"),
        "top_ten_share",
    )


PARETO_CUTOFF_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT product_id, SUM(line_sales) AS sales FROM analysed GROUP BY product_id),
steps AS (SELECT ROW_NUMBER() OVER w AS position, SUM(sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
                 SUM(sales) OVER () AS t
          FROM per WINDOW w AS (ORDER BY sales DESC, product_id))
SELECT COUNT(*) AS total_products,
       CAST(LEAST(COUNT(*) FILTER (WHERE c <= 0.8 * t) + 1, COUNT(*)) AS BIGINT) AS products_for_80,
       CAST(MAX(c) FILTER (WHERE position = LEAST(10, (SELECT COUNT(*) FROM per))) AS DOUBLE)
         / NULLIF(CAST(ANY_VALUE(t) AS DOUBLE), 0) AS top_ten_share
FROM steps"""


def team_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest salesperson margin and how many salespeople grew."""
    a = analysed(spark, folder)
    per = _with_margin(agg.group_measures(a, ["salesperson_id"])).agg(
        F.count(F.lit(1)).alias("salespeople"),
        F.min("margin").alias("min_margin"),
        F.max("margin").alias("max_margin"),
    )
    g = salesperson_growth(a, tables(spark, folder).salespeople).agg(
        F.count_if(F.col("grew")).cast("bigint").alias("grew"),
        F.count("growth").alias("with_growth"),
    )
    return per.crossJoin(g)


def product_margin_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Colour band of each product's realised margin."""
    per = _with_margin(_product_measures(spark, folder))
    band = bands.margin_band("profit", "sales")
    return per.select("product_id", "margin", band.alias("band"), bands.band_colour(band).alias("colour"))


PRODUCT_MARGIN_BANDS_SQL = ANALYSED_SALES_SQL + """,
per AS (SELECT product_id, SUM(line_sales) AS sales, SUM(profit) AS profit FROM analysed GROUP BY product_id),
b AS (SELECT product_id, CAST(profit AS DOUBLE) / NULLIF(CAST(sales AS DOUBLE), 0) AS margin,
             CASE WHEN sales <> 0 AND profit >= 0.40 * sales THEN 'good'
                  WHEN sales <> 0 AND profit >= 0.25 * sales THEN 'caution' ELSE 'bad' END AS band
      FROM per)
SELECT product_id, margin, band,
       CASE band WHEN 'good' THEN '#1D9A8A' WHEN 'caution' THEN '#F2A541' ELSE '#E4572E' END AS colour
FROM b"""


def salesperson_growth_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Arrow label and colour for each salesperson's year-on-year growth."""
    g = salesperson_growth(analysed(spark, folder), tables(spark, folder).salespeople)
    return g.select(
        "salesperson_id",
        "growth",
        bands.growth_is_up("growth").alias("up"),
        bands.growth_arrow_label("growth").alias("arrow_label"),
        bands.growth_colour("growth").alias("colour"),
    )


SALESPERSON_GROWTH_INDICATOR_SQL = SALESPERSON_GROWTH_CTE + """
SELECT salesperson_id, growth, COALESCE(growth, 0) >= 0 AS up,
       CASE WHEN COALESCE(growth, 0) >= 0 THEN '▲ ' ELSE '▼ ' END
         || printf('%.1f', ROUND_EVEN(ABS(COALESCE(growth, 0)) * 100, 1)) || '%' AS arrow_label,
       CASE WHEN COALESCE(growth, 0) >= 0 THEN '#1D9A8A' ELSE '#E4572E' END AS colour
FROM growth"""

TEAM_SPREAD_SQL = SALESPERSON_GROWTH_CTE + """,
m AS (SELECT salesperson_id, CAST(SUM(profit) AS DOUBLE) / NULLIF(CAST(SUM(line_sales) AS DOUBLE), 0) AS margin
      FROM analysed GROUP BY salesperson_id)
SELECT (SELECT COUNT(*) FROM m) AS salespeople, (SELECT MIN(margin) FROM m) AS min_margin,
       (SELECT MAX(margin) FROM m) AS max_margin, (SELECT COUNT(*) FILTER (WHERE grew) FROM growth) AS grew,
       (SELECT COUNT(growth) FROM growth) AS with_growth"""


def recent_member_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Dense sales rank of every product, location, salesperson and customer
    over the last 7 to 360 days. Members without sales rank as zero."""
    sales = analysed(spark, folder)
    last = F.broadcast(sales.agg(F.max("order_date").alias("_last")))
    age = F.datediff("_last", "order_date")
    recent = per_member(sales.crossJoin(last).where(age < max(LAST_N_DAYS))).groupBy("dimension", "member_id").agg(
        *[F.sum(F.when(age < n, F.col("line_sales"))).alias(f"_{n}") for n in LAST_N_DAYS])
    windows = F.array(*[F.struct(F.lit(n).alias("days"), F.col(f"_{n}").alias("sales")) for n in LAST_N_DAYS])
    members = master_members(tables(spark, folder)).join(recent, ["dimension", "member_id"], "left").select(
        "dimension", "member_id", F.inline(windows)).select(
        "days", "dimension", "member_id", F.coalesce("sales", F.lit(0)).cast("decimal(38,4)").alias("sales"))
    return ranking.dense_rank_within(members, ["days", "dimension"], "sales", "sales_rank", "member_id")


RECENT_MEMBER_RANKS_SQL = ANALYSED_SALES_SQL + """,
masters AS (
    SELECT 'product' AS dimension, product_id AS member_id FROM products UNION SELECT 'location', location_id FROM locations
    UNION SELECT 'salesperson', salesperson_id FROM salespeople UNION SELECT 'customer', customer_id FROM customers
),
sold AS (
    SELECT 'product' AS dimension, product_id AS member_id, order_date, line_sales FROM analysed
    UNION ALL SELECT 'location', location_id, order_date, line_sales FROM analysed
    UNION ALL SELECT 'salesperson', salesperson_id, order_date, line_sales FROM analysed
    UNION ALL SELECT 'customer', customer_id, order_date, line_sales FROM analysed
),
n AS (SELECT CAST(unnest([7, 14, 30, 90, 180, 360]) AS INTEGER) AS days),
s AS (
    SELECT n.days, m.dimension, m.member_id, CAST(COALESCE(SUM(s.line_sales), 0) AS DECIMAL(38,4)) AS sales
    FROM n CROSS JOIN masters m LEFT JOIN sold s ON s.dimension = m.dimension AND s.member_id = m.member_id
         AND (SELECT MAX(order_date) FROM analysed) - s.order_date < n.days
    GROUP BY ALL
)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY days, dimension ORDER BY sales DESC) AS INTEGER) AS sales_rank FROM s"""
