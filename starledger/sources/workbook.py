"""Typed sales rows from raw workbook cell grids.

Input is one row per sheet row: ``(source_file, sheet, row_no, cells)`` with
the header at row 1. Each sheet's header is promoted by joining it back to
that sheet's data rows, and every business column is looked up by its header
name, so sheets with swapped columns or extra ``Notes`` columns type
correctly. Parsing is built-in expressions only; a cell that is present but
does not parse becomes null and marks the row invalid.

Workbooks are independent, so the job parallelises across files and sheets;
the header side of the join is one row per sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Business column for each standard header name.
HEADER_TO_COLUMN = {
    "Order ID": "order_id",
    "Product ID": "product_id",
    "Location ID": "location_id",
    "Sales Person ID": "salesperson_id",
    "Customer ID": "customer_id",
    "Order Date": "order_date",
    "Quantity": "quantity",
    "Price": "price",
}

# Day zero of spreadsheet date serials, and the serials of the first and last day of the years 1 to 9999.
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL, LAST_SERIAL = -693593, 2958465

TYPED_COLUMNS = [
    "source_file",
    "sheet",
    "row_no",
    "order_id",
    "product_id",
    "location_id",
    "salesperson_id",
    "customer_id",
    "order_date",
    "quantity",
    "price",
    "is_valid",
]


def _cell(header_name: str) -> Column:
    """Trimmed text of the cell under ``header_name``; null when missing or empty."""
    pos = F.array_position(F.col("header"), F.lit(header_name)).cast("int")
    raw = F.when(pos > 0, F.try_element_at(F.col("cells"), pos))
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(text != "", text)


def parse_date(text: Column) -> Column:
    """'YYYY-MM-DD', or a whole number of days after (or before) 1899-12-30,
    null beyond the years 1 to 9999."""
    iso = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )
    days = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    serial = F.when(days.between(FIRST_SERIAL, LAST_SERIAL), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days))
    return F.coalesce(iso, serial)


def parse_whole_number(text: Column) -> Column:
    """A whole number; '3.0' is allowed, '3.5', 'n/a' and 'TBD' are not."""
    num = F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?$"), text)
    return F.regexp_replace(num, r"\.0*$", "").try_cast("bigint")


def parse_money(text: Column) -> Column:
    """A decimal number, rounded to four decimals."""
    num = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text)
    return num.try_cast("decimal(19,4)")


def typed_rows(sheet_rows: DataFrame) -> DataFrame:
    """One typed row per non-empty data row, with ``is_valid`` and raw ``cells``."""
    headers = sheet_rows.where(F.col("row_no") == 1).select(
        "source_file", "sheet", F.col("cells").alias("header")
    )
    non_empty = F.exists(F.col("cells"), lambda c: c.isNotNull() & c.rlike(r"\S"))
    data = sheet_rows.where((F.col("row_no") > 1) & non_empty)
    joined = data.join(headers, ["source_file", "sheet"], "left")
    text = {col: _cell(name) for name, col in HEADER_TO_COLUMN.items()}
    parsed = {
        "order_id": text["order_id"],
        "product_id": text["product_id"],
        "location_id": text["location_id"],
        "salesperson_id": text["salesperson_id"],
        "customer_id": text["customer_id"],
        "order_date": parse_date(text["order_date"]),
        "quantity": parse_whole_number(text["quantity"]),
        "price": parse_money(text["price"]),
    }
    valid: Column = F.lit(True)
    for expr in parsed.values():
        valid = valid & expr.isNotNull()
    return joined.select(
        "source_file",
        "sheet",
        "row_no",
        *[expr.alias(name) for name, expr in parsed.items()],
        valid.alias("is_valid"),
        "cells",
    )
