"""Shared pieces of the jobs: loading the analysed sales of a folder, and the
reference SQL (DuckDB dialect) that states the same tables declaratively.

The reference SQL is used by the tests to check each job against an
independent statement of what it computes. Every statement runs over views
named after the raw tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.clean import clean_sales
from starledger.operators.model import analysed_sales
from starledger.session import run_dir
from starledger.sources.tables import SalesTables, files_version, load_tables, shared_handle

# Materialized analysed sales, per (session, folder), while a report runs.
_SHARED: dict[tuple[int, str], DataFrame] = {}


def tables(spark: SparkSession, folder: str) -> SalesTables:
    return load_tables(spark, folder)


def analysed(spark: SparkSession, folder: str, keep_orphans: bool = False) -> DataFrame:
    """Cleaned, deduplicated, exactly id-joined and enriched sales."""
    shared = _SHARED.get((id(spark), folder))
    if shared is not None and not keep_orphans:
        return shared
    version = tuple(
        files_version(f"{folder.rstrip('/')}/{name}.parquet")
        for name in ("sales_orders", "products", "locations", "customers", "salespeople")
    )
    return shared_handle(
        spark, ("analysed", folder, keep_orphans), None if None in version else version,
        lambda: analysed_sales(load_tables(spark, folder), keep_orphans=keep_orphans),
    )


@contextmanager
def shared_analysed(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Within the block, every job over ``folder`` reads one written copy of the
    analysed sales, so a report made of many jobs deduplicates the fact once.

    The copy is a Parquet table under the session's shared folder; it cuts the
    lineage, so a lost executor re-reads it instead of recomputing the
    deduplication.
    """
    key = (id(spark), folder)
    if key in _SHARED:
        yield _SHARED[key]
        return
    path = run_dir(spark, "analysed")
    analysed_sales(load_tables(spark, folder)).write.parquet(path)
    _SHARED[key] = spark.read.parquet(path)
    try:
        yield _SHARED[key]
    finally:
        _SHARED.pop(key, None)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, deduplicated sales before any join."""
    return clean_sales(load_tables(spark, folder).sales_orders)


# Complete lines, one per order id (least sheet, source file, row).
CLEAN_SALES_SQL = """
WITH clean_sales AS (
    SELECT order_id, product_id, location_id, salesperson_id, customer_id, order_date, quantity,
           price AS unit_price, CAST(quantity * price AS DECIMAL(38,4)) AS line_sales
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY sheet, source_file, row_no) AS rn
        FROM sales_orders
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND location_id IS NOT NULL
          AND salesperson_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
          AND quantity IS NOT NULL AND price IS NOT NULL
    ) AS ranked
    WHERE rn = 1
)"""

# Clean sales inner-joined on exact ids, with cost, profit and date parts.
ANALYSED_SALES_SQL = CLEAN_SALES_SQL + """,
distinct_customers AS (SELECT DISTINCT customer_id, customer_name FROM customers),
analysed AS (
    SELECT s.order_id, s.product_id, s.location_id, s.salesperson_id, s.customer_id, s.order_date,
           s.quantity, s.unit_price, s.line_sales, p.cost AS unit_cost,
           CAST(s.quantity * p.cost AS DECIMAL(38,4)) AS total_cost,
           CAST(s.line_sales - s.quantity * p.cost AS DECIMAL(38,4)) AS profit,
           CAST(year(s.order_date) AS INTEGER) AS year,
           CAST(month(s.order_date) AS INTEGER) AS month,
           CAST(quarter(s.order_date) AS INTEGER) AS quarter,
           p.product_name, l.city, l.county, l.state,
           c.customer_name || ' (' || c.customer_id || ')' AS customer_label,
           sp.salesperson_name
    FROM clean_sales s
    JOIN products p ON p.product_id = s.product_id
    JOIN locations l ON l.location_id = s.location_id
    JOIN salespeople sp ON sp.salesperson_id = s.salesperson_id
    JOIN distinct_customers c ON c.customer_id = s.customer_id
)"""
