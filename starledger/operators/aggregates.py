"""Measures over the analysed sales: headline figures, breakdowns, series.

Every aggregate is a built-in Spark aggregate, so it runs partially on each
map task before its shuffle; a hot key (one location holds a tenth of all
sales) is pre-reduced to one row per task before it crosses the network.
Shares divide by a one-row total that is broadcast, never by a window over
the whole result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.numbers import ratio
from starledger.operators.ranking import dense_rank_desc


def zero_money() -> Column:
    """A decimal(38,4) zero."""
    return F.lit(0).cast("decimal(38,4)")


KPI_COLUMNS = [
    "total_sales",
    "total_cost",
    "gross_profit",
    "total_orders",
    "total_quantity",
    "active_customers",
    "locations_sold_in",
    "gross_margin",
    "avg_order_value",
    "avg_selling_price",
    "profit_per_unit",
    "avg_line_price",
]


def money_sum(c: str) -> Column:
    """Exact decimal sum that is 0, not null, over no rows."""
    return F.coalesce(F.sum(F.col(c)), zero_money()).cast("decimal(38,4)")


def kpi_row(sales: DataFrame) -> DataFrame:
    """Headline measures of a slice of analysed sales, in one row.

    Sums are 0 and ratios null on an empty slice; ratios are doubles and
    never infinite. The analysed sales hold one row per order id, so the
    distinct order count is the row count, and only customers and
    locations need distinct counts.
    """
    agg = sales.agg(
        money_sum("line_sales").alias("total_sales"),
        money_sum("total_cost").alias("total_cost"),
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("location_id").alias("locations_sold_in"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_line_price"),
    )
    profit = (F.col("total_sales") - F.col("total_cost")).cast("decimal(38,4)")
    return agg.select(
        "total_sales",
        "total_cost",
        profit.alias("gross_profit"),
        "total_orders",
        "total_quantity",
        "active_customers",
        "locations_sold_in",
        ratio(profit, "total_sales").alias("gross_margin"),
        ratio("total_sales", "total_orders").alias("avg_order_value"),
        ratio("total_sales", "total_quantity").alias("avg_selling_price"),
        ratio(profit, "total_quantity").alias("profit_per_unit"),
        "avg_line_price",
    )


def group_measures(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales, profit, quantity and distinct orders per key.

    One line is one order, so within a group the distinct order count equals
    the line count; counting lines keeps the aggregate a single partial
    hash aggregate instead of a distinct-expanding one.
    """
    return sales.groupBy(*keys).agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("sales"),
        F.sum("profit").cast("decimal(38,4)").alias("profit"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
    )


def with_share(grouped: DataFrame, value: str = "sales", total_of: DataFrame | None = None,
               name: str = "share") -> DataFrame:
    """Add value / total of value over all rows, via a broadcast one-row total."""
    source = grouped if total_of is None else total_of
    total = source.agg(F.sum(value).alias("_total"))
    return grouped.crossJoin(F.broadcast(total)).withColumn(name, ratio(value, "_total")).drop("_total")


def with_dense_rank(df: DataFrame, value: str, name: str, calendar_bounded: bool = False) -> DataFrame:
    """Dense rank by ``value`` descending: ties share a rank, no gaps.

    By default distributed over range partitions of the distinct values, so
    it works for dimensions of any size (products, customers). Rows keyed by
    calendar periods (years) are bounded by the calendar, and a one-task
    window over them is cheaper.
    """
    if calendar_bounded:
        return df.withColumn(name, F.dense_rank().over(Window.orderBy(F.col(value).desc())).cast("int"))
    return dense_rank_desc(df, value, name)


def sales_by(sales: DataFrame, keys: Sequence[str], attributes: DataFrame | None = None,
             calendar_bounded: bool = False) -> DataFrame:
    """Sales, profit, quantity, orders, margin, share and dense sales rank per key.

    Grouping is by id; names are attached afterwards from ``attributes``
    (joined on the keys), so members sharing a name stay apart. Set
    ``calendar_bounded`` when the keys are calendar periods.
    """
    grouped = group_measures(sales, keys)
    if attributes is not None:
        grouped = grouped.join(attributes, list(keys), "left")
    out = with_share(grouped).withColumn("margin", ratio("profit", "sales"))
    return with_dense_rank(out, "sales", "sales_rank", calendar_bounded)


def period_series(sales: DataFrame) -> DataFrame:
    """Sales and orders per day, per month and per quarter, as one long table."""
    grains = {
        "day": F.col("order_date"),
        "month": F.trunc("order_date", "month"),
        "quarter": F.trunc("order_date", "quarter"),
    }
    tagged = sales.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(g).alias("grain"), expr.alias("period_start"))
                for g, expr in grains.items()
            ])
        ).alias("p"),
        "line_sales",
    )
    return tagged.groupBy("p.grain", "p.period_start").agg(
        F.sum("line_sales").cast("decimal(38,4)").alias("sales"),
        F.count(F.lit(1)).alias("orders"),
    ).select("grain", "period_start", "sales", "orders")


def daily_totals(sales: DataFrame, value: str = "line_sales") -> DataFrame:
    """(order_date, daily_sales) for days with sales."""
    return sales.groupBy("order_date").agg(F.sum(value).cast("decimal(38,4)").alias("daily_sales"))


def complete_years(sales: DataFrame) -> DataFrame:
    """One row: last_year = the year of the latest sale; complete years are
    those before it."""
    return sales.agg(F.year(F.max("order_date")).cast("int").alias("last_year"))


def in_complete_years(sales: DataFrame) -> DataFrame:
    """Sales of the years before the year of the latest sale."""
    bound = complete_years(sales)
    return (
        sales.crossJoin(F.broadcast(bound))
        .where(F.col("year") < F.col("last_year"))
        .drop("last_year")
    )


def year_pivot(sales: DataFrame, key: str, years: Sequence[int], value: str = "line_sales",
               prefix: str = "sales_") -> DataFrame:
    """One row per key and one column per year, null where the key sold nothing."""
    pivoted = (
        sales.groupBy(key)
        .pivot("year", list(years))
        .agg(F.sum(value).cast("decimal(38,4)"))
    )
    return pivoted.select(key, *[F.col(str(y)).alias(f"{prefix}{y}") for y in years])


def with_bins(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max; the maximum falls in the last bin.

    When all values are equal every value lands in the last bin.
    """
    bounds = values.agg(
        F.min(F.col(value).cast("double")).alias("_lo"),
        F.max(F.col(value).cast("double")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / bins
    raw = F.floor((F.col(value).cast("double") - F.col("_lo")) / width) + 1
    bin_no = F.when(width > 0, F.least(raw, F.lit(bins))).otherwise(F.lit(bins)).cast("int")
    return values.crossJoin(F.broadcast(bounds)).withColumn("bin", bin_no)


def histogram(values: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """(bin, bin_low, bin_high, count) for bins 1..``bins``, empty bins included."""
    spark = values.sparkSession
    binned = with_bins(values, value, bins).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    bounds = values.agg(
        F.min(F.col(value).cast("double")).alias("lo"),
        F.max(F.col(value).cast("double")).alias("hi"),
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return (
        all_bins.crossJoin(F.broadcast(bounds))
        .join(F.broadcast(binned), "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
            (F.col("lo") + F.col("bin") * width).alias("bin_high"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def pearson(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """(n, r): Pearson correlation; null below two pairs or with zero variance."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(xd, yd).alias("cov"),
        F.var_samp(xd).alias("vx"),
        F.var_samp(yd).alias("vy"),
    )
    r = F.when(
        (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
        F.col("cov") / F.sqrt(F.col("vx") * F.col("vy")),
    )
    return agg.select(F.col("n"), r.alias("r"))


def least_squares(points: DataFrame, x: str, y: str) -> DataFrame:
    """(n, slope, intercept, r_squared) of the ordinary least-squares line."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    agg = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xd).alias("mx"),
        F.avg(yd).alias("my"),
        F.covar_pop(xd, yd).alias("cxy"),
        F.var_pop(xd).alias("vx"),
        F.var_pop(yd).alias("vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).otherwise(F.lit(1.0))
    return agg.select(
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, r2).alias("r_squared"),
    )
