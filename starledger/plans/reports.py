"""Report tables: headline cards, dynamic titles, the management answers and
the data behind the dashboard charts.

The two long reports are built from the same jobs as the single answers.
They run inside ``shared_analysed``, so the sales fact is cleaned,
deduplicated and joined once, written, and every answer reads that copy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starledger.functions.numbers import money_label, percent_label, signed_percent_label
from starledger.operators import aggregates as agg
from starledger.plans import budget as budget_jobs
from starledger.plans import measures, periods, rankings
from starledger.plans.common import analysed, shared_analysed, tables


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline cards with display labels."""
    kpis = measures.kpi_summary(spark, folder).select(
        "total_sales", "gross_profit", "gross_margin", "total_orders", "total_quantity", "avg_order_value"
    )
    ach = budget_jobs.budget_achievement_total(spark, folder).select("achievement")
    ytd = periods.yoy_summary(spark, folder).select(F.col("ytd_vs_prior").alias("ytd_growth"))
    cards = kpis.crossJoin(ach).crossJoin(ytd)
    return cards.select(
        "*",
        money_label("total_sales").alias("sales_label"),
        percent_label("gross_margin", 1).alias("margin_label"),
        signed_percent_label("ytd_growth", 1).alias("growth_label"),
        percent_label("achievement", 0).alias("achievement_label"),
    )


def report_titles(spark: SparkSession, folder: str, years: Iterable[int] | None = None, n: int = 10) -> DataFrame:
    """Titles for a slice: the selected year, the top-N size, the achievement."""
    if not 5 <= n <= 25:
        raise ValueError("n must be between 5 and 25")
    a = analysed(spark, folder)
    if years is not None:
        chosen = list(years)
        a = a.where(F.col("year").isin(chosen)) if chosen else a.where(F.lit(False))
    yrs = a.agg(F.count_distinct("year").alias("_n"), F.max("year").alias("_y"))
    ach = budget_jobs.budget_achievement_total(spark, folder).select("achievement")
    trend = F.concat(
        F.lit("Sales trend | "),
        F.when(F.col("_n") == 1, F.col("_y").cast("string")).otherwise(F.lit("All years")),
    )
    budget = F.concat(
        F.lit("Budget achievement: "),
        F.coalesce(percent_label("achievement", 0), F.lit("")),
    )
    return yrs.crossJoin(ach).select(
        trend.alias("title_trend"),
        F.lit(f"Top {n} products by sales").alias("title_product"),
        budget.alias("title_budget"),
    )


def _label_sql(expr: str, decimals: int) -> str:
    return f"printf('%.{decimals}f', ROUND_EVEN(({expr}) * 100, {decimals})) || '%'"


KPI_CARDS_SQL = f"""
SELECT k.total_sales, k.gross_profit, k.gross_margin, k.total_orders, k.total_quantity, k.avg_order_value,
       a.achievement, y.ytd_vs_prior AS ytd_growth,
       '$' || format('{{:,}}', CAST(ROUND_EVEN(k.total_sales, 0) AS HUGEINT)) AS sales_label,
       {_label_sql("k.gross_margin", 1)} AS margin_label,
       CASE WHEN y.ytd_vs_prior IS NOT NULL THEN
            CASE WHEN y.ytd_vs_prior >= 0 THEN '+' ELSE '-' END || {_label_sql("ABS(y.ytd_vs_prior)", 1)} END AS growth_label,
       {_label_sql("a.achievement", 0)} AS achievement_label
FROM ({measures.KPI_SUMMARY_SQL}) AS k, ({budget_jobs.BUDGET_ACHIEVEMENT_TOTAL_SQL}) AS a,
     ({periods.YOY_SUMMARY_SQL}) AS y"""

REPORT_TITLES_SQL = f"""
SELECT 'Sales trend | ' || CASE WHEN y.n = 1 THEN CAST(y.y AS VARCHAR) ELSE 'All years' END AS title_trend,
       'Top 10 products by sales' AS title_product,
       'Budget achievement: ' || COALESCE({_label_sql("a.achievement", 0)}, '') AS title_budget
FROM ({measures.ANALYSED_SALES_SQL} SELECT COUNT(DISTINCT year) AS n, MAX(year) AS y FROM analysed) AS y,
     ({budget_jobs.BUDGET_ACHIEVEMENT_TOTAL_SQL}) AS a"""


# ------------------------------------------------------------------ answers

ANSWER_COLUMNS = ["question", "metric", "position", "label", "value"]


def _answer(question: int, metric: str, df: DataFrame, label: Column | str | None, value: Column | str,
            position: Column | str | None = None) -> DataFrame:
    lab = F.lit(None).cast("string") if label is None else (F.col(label) if isinstance(label, str) else label)
    val = F.col(value) if isinstance(value, str) else value
    pos = F.lit(1) if position is None else (F.col(position) if isinstance(position, str) else position)
    return df.select(
        F.lit(question).alias("question"),
        F.lit(metric).alias("metric"),
        pos.cast("int").alias("position"),
        lab.cast("string").alias("label"),
        val.cast("double").alias("value"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _answers(spark: SparkSession, folder: str) -> list[DataFrame]:
    k = measures.kpi_summary(spark, folder)
    yoy = periods.yoy_summary(spark, folder)
    by_year = measures.sales_by_year(spark, folder)
    tp = rankings.top_products(spark, folder)
    lm = rankings.lowest_margin_products(spark, folder)
    hl = rankings.high_sales_low_margin_products(spark, folder)
    pc = rankings.pareto_cutoff(spark, folder)
    tc = rankings.top_customers(spark, folder)
    share = rankings.top_ten_customer_share(spark, folder)
    ts = rankings.top_salespeople(spark, folder)
    imp = rankings.salesperson_improvers_decliners(spark, folder)
    terr = rankings.top_territories(spark, folder)
    bottom = rankings.bottom_sellers(spark, folder)
    corr = measures.population_sales_correlation(spark, folder)
    under = rankings.underpenetrated_cities(spark, folder)
    ach = budget_jobs.budget_achievement_total(spark, folder)
    status = budget_jobs.budget_status_counts(spark, folder)
    var = budget_jobs.largest_budget_variances(spark, folder)
    seas = measures.seasonality(spark, folder)
    bw = rankings.best_worst_months(spark, folder)
    days = rankings.biggest_sales_days(spark, folder)
    states = tables(spark, folder).locations.where("state is not null").select("state").distinct()
    metric = F.col("metric")
    return [
        _answer(1, "total_sales", k, None, "total_sales"),
        _answer(2, "gross_profit", k, None, "gross_profit"),
        _answer(3, "gross_margin", k, None, "gross_margin"),
        _answer(1, "total_orders", k, None, "total_orders"),
        _answer(1, "avg_order_value", k, None, "avg_order_value"),
        _answer(1, "total_quantity", k, None, "total_quantity"),
        _answer(4, "full_year_growth", yoy, None, "full_year_growth"),
        _answer(4, "ytd_vs_prior", yoy, None, "ytd_vs_prior"),
        _answer(4, "ytd_vs_two_back", yoy, None, "ytd_vs_two_back"),
        _answer(5, "sales_by_year", by_year, F.col("year").cast("string"), "sales", "year"),
        _answer(6, "top_products_by_sales", tp.where(metric == "sales"), "product_name", "value", "position"),
        _answer(7, "top_products_by_profit", tp.where(metric == "profit"), "product_name", "value", "position"),
        _answer(8, "lowest_margin_products", lm, "product_name", "margin", "position"),
        _answer(8, "high_sales_low_margin", hl, "product_name", "margin",
                F.row_number().over(_by_id("product_id"))),
        _answer(9, "top_products_by_units", tp.where(metric == "quantity"), "product_name", "value", "position"),
        _answer(9, "products_for_80_pct", pc, None, "products_for_80"),
        _answer(9, "top_ten_product_share", pc, None, "top_ten_share"),
        _answer(10, "top_customers_by_sales", tc.where(metric == "sales"), "customer_label", "value", "position"),
        _answer(11, "top_ten_customer_share", share, None, "top_ten_share"),
        _answer(11, "customers", share, None, "customers"),
        _answer(12, "top_customers_by_profit", tc.where(metric == "profit"), "customer_label", "value", "position"),
        _answer(13, "best_salesperson", ts.where((metric == "sales") & (F.col("position") == 1)),
                "salesperson_name", "value"),
        _answer(14, "top_salespeople_by_profit", ts.where(metric == "profit"), "salesperson_name", "value", "position"),
        _answer(15, "top_salespeople_by_orders", ts.where(metric == "orders"), "salesperson_name", "value", "position"),
        _answer(15, "improvers", imp.where(F.col("kind") == "improver"), "salesperson_name", "growth", "position"),
        _answer(15, "decliners", imp.where(F.col("kind") == "decliner"), "salesperson_name", "growth", "position"),
        _answer(16, "states", states, "state", F.lit(None), F.row_number().over(_by_id("state"))),
        _answer(16, "top_counties", terr.where(F.col("level") == "county").where(F.col("position") <= 5),
                "name", "sales", "position"),
        _answer(16, "top_cities", terr.where(F.col("level") == "location"), "name", "sales", "position"),
        _answer(17, "bottom_cities", bottom.where(F.col("level") == "location"), "name", "sales", "position"),
        _answer(17, "bottom_products", bottom.where(F.col("level") == "product"), "name", "sales", "position"),
        _answer(18, "population_sales_r", corr, None, "r"),
        _answer(18, "underpenetrated_cities", under, "city", "per_1k", "position"),
        _answer(18, "underpenetrated_population", under, "city", "population", "position"),
        _answer(19, "budget_achievement", ach, None, "achievement"),
        _answer(20, "locations_above_budget", status, None, "above"),
        _answer(21, "locations_below_budget", status, None, "below"),
        _answer(21, "lowest_achievement", status, None, "lowest_achievement"),
        _answer(22, "largest_variances", var, F.col("month").cast("string"), "variance", "position"),
        _answer(23, "seasonality_by_month", seas.where(F.col("period_type") == "month"),
                F.col("period").cast("string"), "sales", "period"),
        _answer(23, "seasonality_by_quarter", seas.where(F.col("period_type") == "quarter"),
                F.col("period").cast("string"), "sales", "period"),
        _answer(23, "best_months", bw.where(F.col("kind") == "best"), F.col("month").cast("string"), "sales",
                "position"),
        _answer(23, "worst_months", bw.where(F.col("kind") == "worst"), F.col("month").cast("string"), "sales",
                "position"),
        _answer(23, "biggest_days", days, F.date_format("order_date", "dd-MMM-yyyy"), "daily_sales", "position"),
    ]


def _by_id(key: str) -> WindowSpec:
    return Window.orderBy(key)


def management_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to the management questions and seasonality, as rows of
    (question, metric, position, label, value)."""
    with shared_analysed(spark, folder):
        return _union(_answers(spark, folder))


# --------------------------------------------------------------- dashboard

CHART_COLUMNS = ["page", "chart", "series", "category", "name", "position", "value"]


def _chart(page: str, chart: str, df: DataFrame, series: Column | str, category: Column | str,
           value: Column | str, position: Column | str | None = None, name: str | None = None) -> DataFrame:
    """One series. ``category`` tells its points apart; ``name`` is what a
    reader sees where that is an id."""

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    return df.select(
        F.lit(page).alias("page"),
        F.lit(chart).alias("chart"),
        c(series).cast("string").alias("series"),
        c(category).cast("string").alias("category"),
        c(category if name is None else name).cast("string").alias("name"),
        (F.lit(None) if position is None else c(position)).cast("int").alias("position"),
        c(value).cast("double").alias("value"),
    )


def _charts(spark: SparkSession, folder: str) -> list[DataFrame]:
    a = analysed(spark, folder)
    lit = F.lit
    cards = kpi_cards(spark, folder)
    card_rows = cards.select(F.explode(F.array(*[
        F.struct(lit(n).alias("k"), F.col(n).cast("double").alias("v"))
        for n in ("total_sales", "gross_profit", "gross_margin", "total_orders", "total_quantity",
                  "avg_order_value", "achievement", "ytd_growth")
    ])).alias("c")).select("c.k", "c.v")
    ma3 = periods.moving_avg_3_months(spark, folder)
    by_year = measures.sales_by_year(spark, folder)
    tp = rankings.top_products(spark, folder).where(F.col("metric") == "sales")
    terr = rankings.top_territories(spark, folder)
    mby = periods.monthly_sales_by_year(spark, folder)
    year_cols = [c for c in mby.columns if c.startswith("sales_")]
    mby_long = mby.select("month", F.explode(F.array(*[
        F.struct(lit(c[len("sales_"):]).alias("y"), F.col(c).alias("v")) for c in year_cols
    ])).alias("p")).select("month", "p.y", "p.v")
    ma30 = periods.moving_avg_30_rows(spark, folder)
    spikes = periods.spike_days(spark, folder).where("is_spike")
    running = periods.running_total_daily(spark, folder)
    pareto = rankings.product_pareto(spark, folder)
    prod = measures.sales_by_dimension(spark, folder)
    hsbm = rankings.high_sales_below_median_margin(spark, folder)
    bottom = rankings.bottom_sellers(spark, folder)
    tc = rankings.top_customers(spark, folder).where(F.col("metric") == "sales")
    share = rankings.top_ten_customer_share(spark, folder)
    hist = measures.customer_sales_histogram(spark, folder)
    ts = rankings.top_salespeople(spark, folder).where(F.col("metric") == "sales")
    growth = periods.salesperson_yoy_growth(spark, folder)
    team = measures.sales_by_salesperson_dimension(spark, folder)
    territory = measures.territory_table(spark, folder)
    trend = measures.population_sales_trendline(spark, folder)
    quarters = a.groupBy(F.year("order_date").alias("y"), F.quarter("order_date").alias("q")).agg(
        F.sum("line_sales").alias("sales"))
    customers = measures.sales_by_customer_dimension(spark, folder)
    bvl = budget_jobs.budget_by_location(spark, folder)
    bvm = budget_jobs.budget_by_month(spark, folder)
    low = budget_jobs.lowest_achievement_locations(spark, folder)
    return [
        _chart("pulse", "headline_cards", card_rows, lit("value"), "k", "v"),
        _chart("pulse", "monthly_trend", ma3, lit("sales"), F.date_format("month_start", "yyyy-MM"), "monthly_sales"),
        _chart("pulse", "monthly_trend", ma3, lit("ma3"), F.date_format("month_start", "yyyy-MM"), "ma3"),
        _chart("pulse", "sales_by_year", by_year, lit("sales"), "year", "sales"),
        _chart("pulse", "top_products", tp, lit("sales"), "product_id", "value", "position", "product_name"),
        _chart("pulse", "top_counties", terr.where(F.col("level") == "county"),
               lit("sales"), "member", "sales", "position", "name"),
        _chart("momentum", "monthly_by_year", mby_long, "y", "month", "v"),
        _chart("momentum", "quarterly_by_year", quarters, "y", "q", "sales", "q"),
        _chart("momentum", "daily_sales", ma30, lit("sales"), "order_date", "daily_sales"),
        _chart("momentum", "daily_sales", ma30, lit("ma30"), "order_date", "ma30"),
        _chart("momentum", "spike_days", spikes, lit("sales"), "order_date", "daily_sales"),
        _chart("momentum", "running_total", running, lit("running_total"), "order_date", "running_total"),
        _chart("product_lab", "pareto", pareto, lit("cum_share"), "product_id", "cum_share", "position", "product_name"),
        _chart("product_lab", "pareto", pareto, lit("sales"), "product_id", "sales", "position", "product_name"),
        *[_chart("product_lab", "sales_vs_margin", prod, lit(m), "product_id", m, name="product_name")
          for m in ("sales", "margin", "profit", "quantity")],
        _chart("product_lab", "high_sales_below_median_margin", hsbm, lit("sales"), "product_id", "sales",
               "position", "product_name"),
        _chart("product_lab", "bottom_products", bottom.where(F.col("level") == "product"), lit("sales"), "member",
               "sales", "position", "name"),
        _chart("customers", "top_customers", tc, lit("sales"), "customer_id", "value", "position", "customer_label"),
        *[_chart("customers", "sales_vs_margin", customers, lit(m), "customer_id", m, name="customer_label")
          for m in ("sales", "margin")],
        _chart("customers", "top_ten_share", share, lit("share"), lit("top ten"), "top_ten_share"),
        _chart("customers", "sales_histogram", hist, lit("customers"), "bin", "customers", "bin"),
        _chart("sales_team", "top_salespeople", ts, lit("sales"), "salesperson_id", "value", "position", "salesperson_name"),
        _chart("sales_team", "growth", growth, lit("growth"), "salesperson_id", "growth", name="salesperson_name"),
        *[_chart("sales_team", "members", team, lit(m), "salesperson_id", m, name="salesperson_name")
          for m in ("orders", "sales", "profit", "margin")],
        *[_chart("territory", "map", territory, lit(m), "location_id", m, name="city")
          for m in ("latitude", "longitude", "sales", "sales_per_1k")],
        *[_chart("territory", "population_scatter", territory, lit(m), "location_id", m, name="city")
          for m in ("population", "sales")],
        *[_chart("territory", "population_trend", trend, lit(m), lit(m), m) for m in ("slope", "intercept")],
        _chart("territory", "top_cities", terr.where(F.col("level") == "location"), lit("sales"), "member", "sales",
               "position", "name"),
        _chart("territory", "bottom_cities", bottom.where(F.col("level") == "location"), lit("sales"), "member",
               "sales", "position", "name"),
        _chart("target_tracker", "budget_by_location", bvl, lit("actual"), "location_id", "actual", name="city"),
        _chart("target_tracker", "budget_by_location", bvl, lit("budget"), "location_id", "budget", name="city"),
        _chart("target_tracker", "budget_by_month", bvm, lit("actual"), "month_start", "actual"),
        _chart("target_tracker", "budget_by_month", bvm, lit("budget"), "month_start", "budget"),
        _chart("target_tracker", "lowest_achievement", low, lit("achievement"), "location_id", "achievement",
               "position", "city"),
    ]


def dashboard_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """The data behind the dashboard charts as one long table of
    (page, chart, series, category, name, position, value)."""
    with shared_analysed(spark, folder):
        return _union(_charts(spark, folder))

