"""Building and writing the star schema.

``sales_fact_build`` turns the appended yearly sheets into the cleaned fact,
written partitioned by order year. The dimension builds write one table each.
``star_schema_build`` runs every builder end to end into a fresh version of
the star and publishes it only when all nine tables are written; tables that
depend on others (calendar, budget) are built from the written versions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import schemas
from starledger.operators import budget as bud
from starledger.operators.clean import SchemaMismatchError, clean_sales, sheet_report
from starledger.operators.model import (
    ANALYSED_COLUMNS,
    dim_customer,
    dim_date,
    dim_location,
    dim_product,
    dim_salesperson,
    enrich_sales,
)
from starledger.plans.common import ANALYSED_SALES_SQL, CLEAN_SALES_SQL, tables
from starledger.plans.storage import StarVersions, VersionedTable, new_version, read_table, write_table
from starledger.schemas import ORDER_COLUMNS
from starledger.session import output_dir, run_dir
from starledger.sources.csv_export import export_and_check

log = logging.getLogger("starledger")

# Sheets named in the log; the report table lists all.
LOGGED_SHEETS = 20


def require_order_columns(sales_orders: DataFrame) -> None:
    """Raise unless the sheets carry every business column. Only column lists
    count: a sheet may have any number of empty cells."""
    missing = [c for c in ORDER_COLUMNS if c not in sales_orders.columns]
    if missing:
        raise SchemaMismatchError(f"the sales sheets lack the columns {missing}")


def load_fact(spark: SparkSession, sales_orders: DataFrame, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean and write the fact partitioned by order year, and account for it
    sheet by sheet; both tables are read back.

    The report compares what was read with what the written fact holds. Sheets
    that lack a business column, and so load no row, are logged by name. The
    fact is published after the report is complete.
    """
    require_order_columns(sales_orders)
    version = new_version()
    table = VersionedTable(spark, output_dir(spark, "tables", "fact_sales")) if path is None else None
    target = table.path(version) if table is not None else path
    fact = clean_sales(sales_orders, keep=("source_file", "sheet")).withColumn("year", F.year("order_date"))
    fact.write.partitionBy("year").parquet(target)
    loaded = spark.read.parquet(target).groupBy("source_file", "sheet").agg(
        F.count("*").alias("loaded"), F.sum("line_sales").alias("loaded_sales"))
    report = sheet_report(sales_orders).join(loaded, ["source_file", "sheet"], "left").withColumns({
        "loaded": F.coalesce("loaded", F.lit(0)),
        "loaded_sales": F.coalesce("loaded_sales", F.lit(0)).cast("decimal(38,4)")}).select(
        "source_file", "sheet", "rows_read", "missing_columns", "incomplete",
        (F.col("rows_read") - F.col("incomplete") - F.col("loaded")).alias("repeated"), "loaded", "loaded_sales")
    reports = VersionedTable(spark, output_dir(spark, "quality", "sales_sheets")).write(report)
    report = spark.read.schema(report.schema).parquet(reports)
    lacking = report.where(F.size("missing_columns") > 0)
    for row in lacking.orderBy(F.col("rows_read").desc(), "source_file", "sheet").limit(LOGGED_SHEETS).collect():
        log.warning("sheet %s of %s lacks %s: its %d rows are dropped", row.sheet, row.source_file,
                    ", ".join(row.missing_columns), row.rows_read)
    total = report.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_read", "incomplete", "repeated", "loaded")]).first()
    log.info("sales rows: %d read, %d incomplete, %d repeated, %d loaded (sheet by sheet in %s)", *total, reports)
    if table is not None:
        table.publish(version)
    return read_table(spark, target, schemas.FACT_SALES), report


def build_fact(spark: SparkSession, sales_orders: DataFrame, path: str | None = None) -> DataFrame:
    """The cleaned fact, written partitioned by order year."""
    return load_fact(spark, sales_orders, path)[0]


def sales_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned sales fact with line sales, written partitioned by order year."""
    return build_fact(spark, tables(spark, folder).sales_orders)


def sales_fact_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact and account for it sheet by sheet: columns a sheet
    lacks, rows dropped and why, rows and sales loaded."""
    return load_fact(spark, tables(spark, folder).sales_orders)[1]


SALES_FACT_LOAD_REPORT_SQL = f"""
WITH marked AS (
    SELECT *, {' AND '.join(f"{c} IS NOT NULL" for c in ORDER_COLUMNS)} AS complete,
           row_number() OVER (PARTITION BY order_id, {' AND '.join(f"{c} IS NOT NULL" for c in ORDER_COLUMNS)}
                              ORDER BY sheet, source_file, row_no) AS place
    FROM sales_orders
)
SELECT source_file, sheet, COUNT(*) AS rows_read,
       list_filter([{', '.join(f"CASE WHEN COUNT({c}) = 0 THEN '{c}' END" for c in ORDER_COLUMNS)}], lambda x: x IS NOT NULL) AS missing_columns,
       COUNT(*) FILTER (WHERE NOT complete) AS incomplete, COUNT(*) FILTER (WHERE complete AND place > 1) AS repeated,
       COUNT(*) FILTER (WHERE complete AND place = 1) AS loaded,
       CAST(COALESCE(SUM(quantity * price) FILTER (WHERE complete AND place = 1), 0) AS DECIMAL(38,4)) AS loaded_sales
FROM marked GROUP BY source_file, sheet"""

SALES_FACT_BUILD_SQL = CLEAN_SALES_SQL + "\nSELECT * FROM clean_sales"


def enriched_sales_fact(spark: SparkSession, folder: str, keep_orphans: bool = False) -> DataFrame:
    """The cleaned sales joined to its dimensions with cost, profit and date parts."""
    t = tables(spark, folder)
    return enrich_sales(
        clean_sales(t.sales_orders), t.products, t.locations, t.customers, t.salespeople, keep_orphans
    ).select(*ANALYSED_COLUMNS)


ENRICHED_SALES_FACT_SQL = ANALYSED_SALES_SQL + "\nSELECT * FROM analysed"


def dim_product_build(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: list price, unit cost, numeric sort key, unit margin."""
    return write_table(spark, "dim_product", dim_product(tables(spark, folder).products), schemas.DIM_PRODUCT)


DIM_PRODUCT_BUILD_SQL = """
SELECT product_id, product_name, cost AS unit_cost, current_price AS list_price,
       CASE WHEN regexp_full_match(substr(product_name, strpos(product_name, ' ') + 1), '[0-9]{1,18}')
                 AND strpos(product_name, ' ') > 0
            THEN CAST(substr(product_name, strpos(product_name, ' ') + 1) AS BIGINT) END AS product_sort,
       CAST(current_price - cost AS DOUBLE) / NULLIF(CAST(current_price AS DOUBLE), 0) AS unit_margin_pct
FROM products"""


def dim_location_build(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension with demographics and a population tier."""
    return write_table(spark, "dim_location", dim_location(tables(spark, folder).locations), schemas.DIM_LOCATION)


DIM_LOCATION_BUILD_SQL = """
SELECT *, CASE WHEN population >= 500000 THEN 'Large (500K+)' WHEN population >= 150000 THEN 'Mid (150-500K)'
               WHEN population IS NOT NULL THEN 'Small (<150K)' END AS population_tier
FROM locations"""


def dim_customer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with a label telling apart customers sharing a name."""
    return write_table(spark, "dim_customer", dim_customer(tables(spark, folder).customers), schemas.DIM_CUSTOMER)


DIM_CUSTOMER_BUILD_SQL = """
SELECT DISTINCT customer_id, customer_name, customer_name || ' (' || customer_id || ')' AS customer_label
FROM customers"""


def dim_salesperson_build(spark: SparkSession, folder: str) -> DataFrame:
    """Salesperson dimension."""
    return write_table(
        spark, "dim_salesperson", dim_salesperson(tables(spark, folder).salespeople), schemas.DIM_SALESPERSON
    )


DIM_SALESPERSON_BUILD_SQL = "SELECT salesperson_id, salesperson_name FROM salespeople"


def dim_date_build(spark: SparkSession, folder: str) -> DataFrame:
    """Daily calendar from 1 January of the first clean sale year to the last sale."""
    cal = dim_date(clean_sales(tables(spark, folder).sales_orders))
    return write_table(spark, "dim_date", cal, schemas.DIM_DATE)


DIM_DATE_BUILD_SQL = CLEAN_SALES_SQL + """,
b AS (SELECT CAST(date_trunc('year', MIN(order_date)) AS DATE) AS first, MAX(order_date) AS last FROM clean_sales),
cal AS (SELECT CAST(d AS DATE) AS date FROM b, generate_series(CAST(b.first AS TIMESTAMP), CAST(b.last AS TIMESTAMP),
        INTERVAL 1 DAY) AS t(d))
SELECT date, CAST(year(date) AS INTEGER) AS year, 'Q' || quarter(date) AS quarter,
       CAST(month(date) AS INTEGER) AS month_number, strftime(date, '%B') AS month_name,
       strftime(date, '%b') AS month_short, strftime(date, '%Y-%m') AS year_month, CAST(day(date) AS INTEGER) AS day,
       CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CAST(floor((dayofyear(date) + isodow(CAST(date_trunc('year', date) AS DATE)) - 2) / 7) + 1 AS INTEGER) AS week_of_year,
       year(date) || '-Q' || quarter(date) AS year_quarter, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month_sort,
       strftime(date, '%a') AS day_name, CAST(isodow(date) AS INTEGER) AS day_of_week
FROM cal"""


def build_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Write all nine star tables into a new version and publish it.

    The calendar is derived from the written fact and the budget from the
    written location dimension, so every table agrees with the others.
    """
    t = tables(spark, folder)
    versions = StarVersions(spark)
    v = versions.new_version()
    out: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        out[name] = write_table(
            spark, name, df, schemas.STAR_TABLES[name], partition_by=partition_by, path=versions.table_path(v, name)
        )
        return out[name]

    fact = build_fact(spark, t.sales_orders, path=versions.table_path(v, "fact_sales"))
    out["fact_sales"] = fact
    put("dim_product", dim_product(t.products))
    locations = put("dim_location", dim_location(t.locations))
    put("dim_customer", dim_customer(t.customers))
    put("dim_salesperson", dim_salesperson(t.salespeople))
    calendar = put("dim_date", dim_date(fact))
    annual = put("budget_annual", bud.budget_annual(t.budget_sheet, locations))
    season = put("budget_season", bud.budget_season(t.budget_sheet))
    put("fact_budget", bud.fact_budget_monthly(annual, season, calendar))
    orphans = t.budget_sheet.where(F.col("location_id").isNotNull()).join(
        locations.select("location_id"), "location_id", "left_anti"
    ).count()
    allocation = season.agg(F.sum("allocation")).first()[0]
    log.info("budget: %d budget ids dropped as unknown locations; allocations sum to %s", orphans, allocation)
    versions.publish(v)
    return out


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the whole star schema; one row per table with its row count."""
    built = build_star(spark, folder)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in built.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


STAR_SCHEMA_BUILD_SQL = CLEAN_SALES_SQL + """,
cal_bounds AS (SELECT CAST(date_trunc('year', MIN(order_date)) AS DATE) AS first, MAX(order_date) AS last
               FROM clean_sales),
cal_months AS (SELECT year(d) AS y, month(d) AS m FROM cal_bounds,
               generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 DAY) AS t(d) GROUP BY 1, 2),
annual AS (SELECT location_id FROM budget_sheet WHERE location_id IN (SELECT location_id FROM locations)),
season AS (SELECT month_number FROM budget_sheet WHERE month_number IS NOT NULL)
SELECT 'fact_sales' AS table_name, (SELECT COUNT(*) FROM clean_sales) AS row_count
UNION ALL SELECT 'dim_product', (SELECT COUNT(*) FROM products)
UNION ALL SELECT 'dim_location', (SELECT COUNT(*) FROM locations)
UNION ALL SELECT 'dim_customer', (SELECT COUNT(DISTINCT customer_id) FROM customers)
UNION ALL SELECT 'dim_salesperson', (SELECT COUNT(*) FROM salespeople)
UNION ALL SELECT 'dim_date', (SELECT last - first + 1 FROM cal_bounds)
UNION ALL SELECT 'budget_annual', (SELECT COUNT(*) FROM annual)
UNION ALL SELECT 'budget_season', (SELECT COUNT(*) FROM season)
UNION ALL SELECT 'fact_budget', (SELECT COUNT(*) FROM annual, cal_months JOIN season ON season.month_number = cal_months.m)"""


def read_star(spark: SparkSession, version: str | None = None) -> dict[str, DataFrame]:
    """The published (or a given) version of the star schema."""
    versions = StarVersions(spark)
    v = version or versions.current()
    if v is None:
        raise FileNotFoundError("no star schema has been published")
    return {name: read_table(spark, versions.table_path(v, name), schema) for name, schema in schemas.STAR_TABLES.items()}


def star_schema_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each star table as a headered CSV folder and confirm that the
    files read back, with the declared schema, to the same rows."""
    built = build_star(spark, folder)
    root = run_dir(spark, "csv_export")
    parts = [
        export_and_check(spark, name, df, schemas.STAR_TABLES[name], f"{root}/{name}")
        for name, df in built.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAR_SCHEMA_CSV_EXPORT_SQL = (
    "SELECT table_name, row_count AS rows_written, true AS round_trip_ok FROM ("
    + STAR_SCHEMA_BUILD_SQL
    + ") AS counts"
)
