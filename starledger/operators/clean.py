"""Cleaning sales lines: schema checks, incomplete rows, duplicate orders.

A sales line is complete when none of its eight business columns is null.
Among the complete lines of one order id the survivor is the least by an
explicit ordering (sheet, source file, row), so the result never depends on
how the input was split into files or partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.schemas import ORDER_COLUMNS, PROVENANCE_COLUMNS


class SchemaMismatchError(ValueError):
    """Appended tables do not share one column list."""


def require_same_columns(frames: Sequence[DataFrame]) -> list[str]:
    """Raise unless every frame has the same column names in the same order."""
    columns = [list(df.columns) for df in frames]
    for other in columns[1:]:
        if other != columns[0]:
            raise SchemaMismatchError(f"column lists differ: {columns[0]} vs {other}")
    return columns[0] if columns else []


def sheet_report(sales_orders: DataFrame) -> DataFrame:
    """Per sheet: its rows, the business columns it lacks and its incomplete rows.

    Appended sheets arrive typed into one table, where a column that a sheet
    lacks is null in all of its rows. A column with any value is there,
    however many of its cells are empty.
    """
    lacking = F.array(*[F.when(F.count(c) == 0, F.lit(c)) for c in ORDER_COLUMNS])
    incomplete = " OR ".join(f"`{c}` IS NULL" for c in ORDER_COLUMNS)
    return sales_orders.groupBy("source_file", "sheet").agg(
        F.count("*").alias("rows_read"), F.array_compact(lacking).alias("missing_columns"),
        F.expr(f"count_if({incomplete})").alias("incomplete"))


def complete_rows(df: DataFrame, required: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Rows with no null among ``required``."""
    return df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in required))


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order`` (column names, ascending).

    Written as ``row_number() == 1`` so the planner adds a partial group limit
    before the shuffle: at most one row per key and map task crosses the
    network, and duplicates never pile up in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rn = (
        f"row_number() OVER (PARTITION BY {', '.join(f'`{k}`' for k in keys)} "
        f"ORDER BY {', '.join(f'`{c}`' for c in order)})"
    )
    return df.withColumn("_rn", F.expr(rn)).where("_rn = 1").drop("_rn")


def clean_sales(sales_orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaned sales fact: complete lines, one per order id, with line sales.

    Columns: the eight order columns with price renamed unit_price, and
    line_sales = quantity * unit_price, exact in decimal(38,4). ``keep`` names
    columns of a row's origin (sheet, source_file, row_no) to carry along.
    """
    complete = complete_rows(sales_orders.select(*ORDER_COLUMNS, *PROVENANCE_COLUMNS))
    survivors = first_per_key(complete, "order_id", PROVENANCE_COLUMNS)
    return survivors.selectExpr(
        "order_id",
        "product_id",
        "location_id",
        "salesperson_id",
        "customer_id",
        "order_date",
        "quantity",
        "price AS unit_price",
        "CAST(quantity * price AS DECIMAL(38,4)) AS line_sales",
        *keep,
    )


def row_counts(sales_orders: DataFrame) -> DataFrame:
    """Rows before cleaning, complete rows, surviving orders and duplicates removed.

    One pass: complete rows are counted conditionally and distinct order ids
    among them with a conditional distinct count, so no second scan is needed.
    """
    complete: Column = F.lit(True)
    for c in ORDER_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    agg = sales_orders.select(*ORDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(complete).alias("complete_rows"),
        F.count_distinct(F.when(complete, F.col("order_id"))).alias("clean_rows"),
    )
    return agg.select(
        "raw_rows",
        "complete_rows",
        "clean_rows",
        (F.col("complete_rows") - F.col("clean_rows")).alias("duplicates_removed"),
    )
