"""Declared schemas of the raw input tables and of the model tables.

Nothing is inferred: every read and every written table carries one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
MONEY_SUM = T.DecimalType(38, 4)
WEIGHT = T.DecimalType(9, 6)

# The eight business columns of a sales line, in sheet order.
ORDER_COLUMNS = [
    "order_id",
    "product_id",
    "location_id",
    "salesperson_id",
    "customer_id",
    "order_date",
    "quantity",
    "price",
]

# Where each row came from; together these identify a sheet row.
PROVENANCE_COLUMNS = ["sheet", "source_file", "row_no"]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SALES_ORDERS = _struct(
    ("order_id", T.StringType()),
    ("product_id", T.StringType()),
    ("location_id", T.StringType()),
    ("salesperson_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("quantity", T.LongType()),
    ("price", MONEY),
    ("source_file", T.StringType()),
    ("sheet", T.StringType()),
    ("row_no", T.LongType()),
    ("loaded_at", T.TimestampType()),
)

SHEET_ROWS = _struct(
    ("source_file", T.StringType()),
    ("sheet", T.StringType()),
    ("row_no", T.LongType()),
    ("cells", T.ArrayType(T.StringType(), True)),
)

CUSTOMERS = _struct(("customer_id", T.StringType()), ("customer_name", T.StringType()))

PRODUCTS = _struct(
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("cost", MONEY),
    ("current_price", MONEY),
    ("original_sale_price", MONEY),
    ("discount", MONEY),
    ("taxes", MONEY),
)

LOCATIONS = _struct(
    ("location_id", T.StringType()),
    ("city", T.StringType()),
    ("county", T.StringType()),
    ("state_code", T.StringType()),
    ("state", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("population", T.LongType()),
    ("households", T.LongType()),
    ("median_income", T.LongType()),
)

SALESPEOPLE = _struct(("salesperson_id", T.StringType()), ("salesperson_name", T.StringType()))

BUDGET_SHEET = _struct(
    ("location_id", T.StringType()),
    ("name", T.StringType()),
    ("revenue", MONEY),
    ("month", T.StringType()),
    ("month_number", T.LongType()),
    ("monthly_allocation", WEIGHT),
)

RAW_TABLES: dict[str, T.StructType] = {
    "sales_orders": SALES_ORDERS,
    "sheet_rows": SHEET_ROWS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "locations": LOCATIONS,
    "salespeople": SALESPEOPLE,
    "budget_sheet": BUDGET_SHEET,
}

# ---------------------------------------------------------------- model tables

FACT_SALES = _struct(
    ("order_id", T.StringType()),
    ("product_id", T.StringType()),
    ("location_id", T.StringType()),
    ("salesperson_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("quantity", T.LongType()),
    ("unit_price", MONEY),
    ("line_sales", MONEY_SUM),
)

DIM_PRODUCT = _struct(
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("unit_cost", MONEY),
    ("list_price", MONEY),
    ("product_sort", T.LongType()),
    ("unit_margin_pct", T.DoubleType()),
)

DIM_LOCATION = _struct(
    ("location_id", T.StringType()),
    ("city", T.StringType()),
    ("county", T.StringType()),
    ("state_code", T.StringType()),
    ("state", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("population", T.LongType()),
    ("households", T.LongType()),
    ("median_income", T.LongType()),
    ("population_tier", T.StringType()),
)

DIM_CUSTOMER = _struct(
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("customer_label", T.StringType()),
)

DIM_SALESPERSON = _struct(("salesperson_id", T.StringType()), ("salesperson_name", T.StringType()))

DIM_DATE = _struct(
    ("date", T.DateType()),
    ("year", T.IntegerType()),
    ("quarter", T.StringType()),
    ("month_number", T.IntegerType()),
    ("month_name", T.StringType()),
    ("month_short", T.StringType()),
    ("year_month", T.StringType()),
    ("day", T.IntegerType()),
    ("iso_week", T.IntegerType()),
    ("week_of_year", T.IntegerType()),
    ("year_quarter", T.StringType()),
    ("year_month_sort", T.IntegerType()),
    ("day_name", T.StringType()),
    ("day_of_week", T.IntegerType()),
)

BUDGET_ANNUAL = _struct(
    ("location_id", T.StringType()),
    ("budget_label", T.StringType()),
    ("annual_budget", MONEY),
)

BUDGET_SEASON = _struct(
    ("month_short", T.StringType()),
    ("month_number", T.IntegerType()),
    ("allocation", WEIGHT),
)

FACT_BUDGET = _struct(
    ("location_id", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("budget", T.DoubleType()),
)

FACT_BUDGET_DAILY = _struct(
    ("location_id", T.StringType()),
    ("date", T.DateType()),
    ("daily_budget", T.DoubleType()),
)

STAR_TABLES: dict[str, T.StructType] = {
    "fact_sales": FACT_SALES,
    "dim_product": DIM_PRODUCT,
    "dim_location": DIM_LOCATION,
    "dim_customer": DIM_CUSTOMER,
    "dim_salesperson": DIM_SALESPERSON,
    "dim_date": DIM_DATE,
    "budget_annual": BUDGET_ANNUAL,
    "budget_season": BUDGET_SEASON,
    "fact_budget": FACT_BUDGET,
}
