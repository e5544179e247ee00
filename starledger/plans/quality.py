"""Data-quality jobs: sheet headers, row counts, integrity and orphan checks.

Checks that set rows aside (unknown budget locations, orphan sales) also
publish them as a new version of a quarantine table under the session's
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import budget as bud
from starledger.operators import quality as dq
from starledger.operators.clean import clean_sales, row_counts
from starledger.operators.members import likely_members, master_members, per_member
from starledger.operators.timeseries import date_bounds
from starledger.plans.common import CLEAN_SALES_SQL, tables
from starledger import schemas
from starledger.schemas import ORDER_COLUMNS
from starledger.plans.storage import VersionedTable
from starledger.session import output_dir


def write_quarantine(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` as the new version of quarantine table ``name`` and read it back."""
    path = VersionedTable(spark, output_dir(spark, "quarantine", name)).write(rows)
    return spark.read.parquet(path)


def sheet_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet's header and whether it is the standard eight columns in order."""
    return dq.sheet_headers(tables(spark, folder).sheet_rows)


SHEET_SCHEMA_CHECK_SQL = """
WITH h AS (SELECT source_file, sheet, cells AS header FROM sheet_rows WHERE row_no = 1),
c AS (SELECT source_file, sheet, COUNT(*) FILTER (WHERE row_no > 1) AS data_rows FROM sheet_rows GROUP BY 1, 2)
SELECT c.source_file, c.sheet, h.header,
       COALESCE(h.header = ['Order ID', 'Product ID', 'Location ID', 'Sales Person ID', 'Customer ID', 'Order Date',
                            'Quantity', 'Price'], false) AS matches_standard,
       c.data_rows
FROM c LEFT JOIN h ON h.source_file = c.source_file AND h.sheet = c.sheet"""


def fact_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before cleaning, complete rows, clean orders and duplicates removed."""
    return row_counts(tables(spark, folder).sales_orders)


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in ORDER_COLUMNS)

FACT_ROW_COUNTS_SQL = f"""
SELECT COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE {_COMPLETE}) AS complete_rows,
       COUNT(DISTINCT CASE WHEN {_COMPLETE} THEN order_id END) AS clean_rows,
       COUNT(*) FILTER (WHERE {_COMPLETE}) - COUNT(DISTINCT CASE WHEN {_COMPLETE} THEN order_id END) AS duplicates_removed
FROM sales_orders"""


def sales_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date of the clean sales; whether the last year is partial."""
    fact = clean_sales(tables(spark, folder).sales_orders)
    r = fact.agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    return r.select(
        "first_date",
        "last_date",
        ((F.month("last_date") != 12) | (F.dayofmonth("last_date") != 31)).alias("last_year_partial"),
    )


SALES_DATE_RANGE_SQL = CLEAN_SALES_SQL + """
SELECT MIN(order_date) AS first_date, MAX(order_date) AS last_date,
       NOT (month(MAX(order_date)) = 12 AND day(MAX(order_date)) = 31) AS last_year_partial
FROM clean_sales"""


def customer_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids against distinct names."""
    return dq.name_collisions(tables(spark, folder).customers)


CUSTOMER_NAME_COLLISIONS_SQL = """
WITH c AS (SELECT DISTINCT customer_id, customer_name FROM customers),
n AS (SELECT customer_name, COUNT(*) AS ids FROM c WHERE customer_name IS NOT NULL GROUP BY customer_name)
SELECT (SELECT COUNT(*) FROM c) AS customer_ids, (SELECT COUNT(*) FROM n) AS distinct_names,
       (SELECT COALESCE(SUM(ids) FILTER (WHERE ids > 1), 0) FROM n) AS ids_sharing_name,
       (SELECT COUNT(*) FILTER (WHERE customer_name IS NULL) FROM c) AS null_names"""


def geo_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of states, counties and cities in the location table."""
    return dq.geo_counts(tables(spark, folder).locations)


GEO_CARDINALITY_SQL = """
SELECT COUNT(DISTINCT state) AS states, COUNT(DISTINCT county) AS counties, COUNT(DISTINCT city) AS city_names,
       COUNT(*) AS locations, list_sort(list_distinct(list(state))) AS state_list
FROM locations"""


def budget_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Budget ids, unknown ones among them, budget-less locations, allocation sum."""
    t = tables(spark, folder)
    return dq.budget_checks(t.budget_sheet, t.locations)


BUDGET_INTEGRITY_SQL = """
WITH ids AS (SELECT location_id FROM budget_sheet WHERE location_id IS NOT NULL)
SELECT (SELECT COUNT(*) FROM ids) AS budget_ids,
       (SELECT COUNT(*) FROM ids WHERE location_id NOT IN (SELECT location_id FROM locations)) AS orphan_ids,
       (SELECT COUNT(*) FROM ids WHERE location_id IN (SELECT location_id FROM locations)) AS kept_ids,
       (SELECT COUNT(*) FROM locations WHERE location_id NOT IN (SELECT location_id FROM ids)) AS locations_without_budget,
       (SELECT CAST(COALESCE(SUM(monthly_allocation), 0) AS DECIMAL(19,6)) FROM budget_sheet) AS allocation_sum"""


def budget_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Budget rows of unknown locations, written to the quarantine."""
    t = tables(spark, folder)
    return write_quarantine(spark, "budget_orphans", bud.budget_orphans(t.budget_sheet, t.locations))


BUDGET_ORPHAN_ROWS_SQL = """
SELECT location_id, name AS budget_label, revenue AS annual_budget FROM budget_sheet
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations)"""


def fact_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column, duplicate orders, orphan keys per dimension, and days
    with sales against calendar days, as (metric, value) rows."""
    t = tables(spark, folder)
    so = t.sales_orders
    fact = clean_sales(so)
    nulls = dq.null_counts(so)
    counts = row_counts(so).select(F.col("duplicates_removed").alias("duplicate_rows"))
    flagged = dq.orphan_flags(fact, t.products, t.locations, t.salespeople, t.customers)
    orphans = flagged.agg(
        *[
            F.count_if(F.array_contains("missing", dim)).cast("bigint").alias(f"orphan_{dim}")
            for dim in ("product", "location", "salesperson", "customer")
        ],
        F.count_distinct("order_date").alias("days_with_sales"),
    )
    bounds = date_bounds(fact).select(
        F.coalesce(F.datediff("last", "first") + 1, F.lit(0)).cast("bigint").alias("calendar_days")
    )
    wide = nulls.crossJoin(counts).crossJoin(orphans).crossJoin(bounds)
    metrics = [f"null_{c}" for c in ORDER_COLUMNS] + [
        "duplicate_rows", "orphan_product", "orphan_location", "orphan_salesperson", "orphan_customer",
        "days_with_sales", "calendar_days",
    ]
    rows = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.metric", "r.value")


FACT_INTEGRITY_SQL = CLEAN_SALES_SQL + f""",
nulls AS (
    SELECT {', '.join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in ORDER_COLUMNS)} FROM sales_orders
),
dups AS (SELECT COUNT(*) FILTER (WHERE {_COMPLETE}) - COUNT(DISTINCT CASE WHEN {_COMPLETE} THEN order_id END) AS v
         FROM sales_orders)
SELECT * FROM (
    {' UNION ALL '.join(f"SELECT 'null_{c}' AS metric, null_{c} AS value FROM nulls" for c in ORDER_COLUMNS)}
    UNION ALL SELECT 'duplicate_rows', v FROM dups
    UNION ALL SELECT 'orphan_product', COUNT(*) FROM clean_sales WHERE product_id NOT IN (SELECT product_id FROM products)
    UNION ALL SELECT 'orphan_location', COUNT(*) FROM clean_sales WHERE location_id NOT IN (SELECT location_id FROM locations)
    UNION ALL SELECT 'orphan_salesperson', COUNT(*) FROM clean_sales
              WHERE salesperson_id NOT IN (SELECT salesperson_id FROM salespeople)
    UNION ALL SELECT 'orphan_customer', COUNT(*) FROM clean_sales WHERE customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL SELECT 'days_with_sales', COUNT(DISTINCT order_date) FROM clean_sales
    UNION ALL SELECT 'calendar_days', COALESCE(MAX(order_date) - CAST(date_trunc('year', MIN(order_date)) AS DATE) + 1, 0)
              FROM clean_sales
)"""


def budget_label_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Known budget locations whose label differs from the city name."""
    t = tables(spark, folder)
    return dq.label_mismatches(t.budget_sheet, t.locations)


BUDGET_LABEL_MISMATCH_SQL = """
SELECT b.location_id, b.name AS budget_label, l.city
FROM budget_sheet b JOIN locations l ON l.location_id = b.location_id
WHERE b.name IS DISTINCT FROM l.city"""


def redundant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Constant columns and always-equal column pairs of the product and
    location masters."""
    t = tables(spark, folder)
    return dq.redundant_columns(t.products, "products").unionByName(
        dq.redundant_columns(t.locations, "locations")
    )


def _redundant_columns_sql(table: str, schema) -> str:
    """Constant columns and always-equal same-typed pairs of one declared table."""
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    checks = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_a, CAST(NULL AS VARCHAR) AS column_b, 'constant' AS kind "
        f"FROM {table} HAVING COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) <= 1"
        for c, _ in fields
    ]
    for i, (a, ta) in enumerate(fields):
        for b, tb in fields[i + 1:]:
            if ta == tb:
                checks.append(
                    f"SELECT '{table}', '{a}', '{b}', 'equal' FROM {table} "
                    f"HAVING COALESCE(BOOL_AND({a} IS NOT DISTINCT FROM {b}), true)"
                )
    return "\nUNION ALL\n".join(checks)


REDUNDANT_COLUMNS_SQL = (
    _redundant_columns_sql("products", schemas.PRODUCTS)
    + "\nUNION ALL\n"
    + _redundant_columns_sql("locations", schemas.LOCATIONS)
)


def orphan_sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales whose product, location, salesperson or customer is unknown,
    written to the quarantine with the failing dimensions listed."""
    t = tables(spark, folder)
    fact = clean_sales(t.sales_orders).withColumnRenamed("unit_price", "price")
    flagged = dq.orphan_flags(fact, t.products, t.locations, t.salespeople, t.customers)
    rows = flagged.where(F.size("missing") > 0).select(*ORDER_COLUMNS, "missing")
    return write_quarantine(spark, "orphan_sales", rows)


ORPHAN_SALES_QUARANTINE_SQL = CLEAN_SALES_SQL + """,
m AS (
    SELECT s.*, list_filter([
        CASE WHEN s.product_id NOT IN (SELECT product_id FROM products) THEN 'product' END,
        CASE WHEN s.location_id NOT IN (SELECT location_id FROM locations) THEN 'location' END,
        CASE WHEN s.salesperson_id NOT IN (SELECT salesperson_id FROM salespeople) THEN 'salesperson' END,
        CASE WHEN s.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'customer' END], lambda x: x IS NOT NULL) AS missing
    FROM clean_sales s
)
SELECT order_id, product_id, location_id, salesperson_id, customer_id, order_date, quantity, unit_price AS price, missing
FROM m WHERE len(missing) > 0"""


def orphan_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown ids of clean sales, the orders and sales they cost the analysis,
    and the known id each one most likely means."""
    t = tables(spark, folder)
    sold = per_member(clean_sales(t.sales_orders)).groupBy("dimension", "member_id").agg(
        F.count("*").alias("orders"), F.sum("line_sales").cast("decimal(38,4)").alias("sales"))
    masters = master_members(t)
    unknown = sold.join(masters, ["dimension", "member_id"], "left_anti")
    return likely_members(unknown, masters).withColumnRenamed("member_id", "orphan_id").select(
        "dimension", "orphan_id", "orders", "sales", "suggested_id")


ORPHAN_ID_REPAIR_SQL = CLEAN_SALES_SQL + """,
ids AS (
    SELECT 'product' AS dimension, product_id AS id, line_sales FROM clean_sales
    UNION ALL SELECT 'location', location_id, line_sales FROM clean_sales
    UNION ALL SELECT 'salesperson', salesperson_id, line_sales FROM clean_sales
    UNION ALL SELECT 'customer', customer_id, line_sales FROM clean_sales
),
masters AS (
    SELECT 'product' AS dimension, product_id AS id FROM products UNION SELECT 'location', location_id FROM locations
    UNION SELECT 'salesperson', salesperson_id FROM salespeople UNION SELECT 'customer', customer_id FROM customers
),
spelled AS (SELECT dimension, id, regexp_replace(translate(id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                 '^\\s+|\\s+$', '', 'g') AS alike
            FROM (SELECT dimension, id FROM masters UNION SELECT dimension, id FROM ids)),
orphans AS (SELECT dimension, id, COUNT(*) AS orders, CAST(SUM(line_sales) AS DECIMAL(38,4)) AS sales FROM ids
            WHERE (dimension, id) NOT IN (SELECT (dimension, id) FROM masters) GROUP BY ALL)
SELECT o.dimension, o.id AS orphan_id, o.orders, o.sales, CASE WHEN COUNT(m.id) = 1 THEN MIN(m.id) END AS suggested_id
FROM orphans o JOIN spelled s ON s.dimension = o.dimension AND s.id = o.id
LEFT JOIN (SELECT s.* FROM spelled s JOIN masters m ON m.dimension = s.dimension AND m.id = s.id) m
       ON m.dimension = o.dimension AND m.alike = s.alike
GROUP BY ALL"""


def duplicate_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered with differing contents, what differs, and the sales
    of the row the fact keeps next to those of the latest row."""
    return dq.conflicting_orders(tables(spark, folder).sales_orders)


DUPLICATE_ORDER_CONFLICTS_SQL = f"""
WITH complete AS (SELECT *, CAST(quantity * price AS DECIMAL(38,4)) AS sales FROM sales_orders WHERE {_COMPLETE})
SELECT order_id, COUNT(DISTINCT ({', '.join(dq.CONTENT_COLUMNS)})) AS versions,
       list_filter([{', '.join(f"CASE WHEN COUNT(DISTINCT {c}) > 1 THEN '{c}' END" for c in dq.CONTENT_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS differing,
       FIRST(sales ORDER BY sheet, source_file, row_no) AS kept_sales,
       FIRST(sales ORDER BY loaded_at DESC, sheet DESC, source_file DESC, row_no DESC) AS latest_sales
FROM complete GROUP BY order_id HAVING versions > 1"""
