"""The star schema: dimensions and the analysed (enriched) sales fact.

Dimensions join the fact on the exact id text: no trimming or case folding,
so ' LC105' and 'lc105' are unknown locations. The product, location and
salesperson masters are small and fixed; the customer master grows with the
business, so it is never broadcast by hint. Spark broadcasts a side only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides; adaptive execution re-checks that choice
against actual sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import bands
from starledger.functions.dates import calendar_attributes
from starledger.operators.clean import clean_sales
from starledger.operators.timeseries import calendar_spine, date_bounds
from starledger.sources.tables import SalesTables


def dim_product(products: DataFrame) -> DataFrame:
    """Product dimension: list price, unit cost, numeric sort key, unit margin.

    product_sort is the text after the first space of the name read as a
    whole number ('Gear 15' gives 15); null when there is no space or that
    text is not a whole number ('Gear 15 Plus' gives null).
    """
    name = F.col("product_name")
    space = F.instr(name, " ")
    rest = F.when(space > 0, F.expr("substring(product_name, instr(product_name, ' ') + 1)"))
    sort_key = F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("bigint"))
    list_price = F.col("current_price")
    return products.select(
        "product_id",
        "product_name",
        F.col("cost").alias("unit_cost"),
        list_price.alias("list_price"),
        sort_key.alias("product_sort"),
        F.when(
            list_price != 0,
            (list_price - F.col("cost")).cast("double") / list_price.cast("double"),
        ).alias("unit_margin_pct"),
    )


def dim_location(locations: DataFrame) -> DataFrame:
    """Location dimension with a population tier."""
    return locations.select(
        "location_id",
        "city",
        "county",
        "state_code",
        "state",
        "latitude",
        "longitude",
        "population",
        "households",
        "median_income",
        bands.population_tier("population").alias("population_tier"),
    )


def customer_label(name: str = "customer_name", cid: str = "customer_id"):
    """'Name (ID)', null when the name is null."""
    return F.concat(F.col(name), F.lit(" ("), F.col(cid), F.lit(")"))


def distinct_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id.

    Rows sharing a customer id are exact copies, so keeping any one of them
    is exact; the aggregate runs partially before its shuffle.
    """
    return customers.dropDuplicates(["customer_id"])


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer dimension with a label that tells apart customers sharing a name."""
    return distinct_customers(customers).select(
        "customer_id", "customer_name", customer_label().alias("customer_label")
    )


def dim_salesperson(salespeople: DataFrame) -> DataFrame:
    return salespeople.select("salesperson_id", "salesperson_name")


ANALYSED_COLUMNS = [
    "order_id",
    "product_id",
    "location_id",
    "salesperson_id",
    "customer_id",
    "order_date",
    "quantity",
    "unit_price",
    "line_sales",
    "unit_cost",
    "total_cost",
    "profit",
    "year",
    "month",
    "quarter",
    "product_name",
    "city",
    "county",
    "state",
    "customer_label",
    "salesperson_name",
]


def enrich_sales(
    fact: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    customers: DataFrame,
    salespeople: DataFrame,
    keep_orphans: bool = False,
) -> DataFrame:
    """Join the cleaned fact to its four dimensions and add cost, profit and
    date parts.

    Inner joins drop sales whose product, location, salesperson or customer
    is unknown. With ``keep_orphans`` they stay, with null attributes and an
    unknown product costing nothing.
    """
    how = "left" if keep_orphans else "inner"
    prod = products.selectExpr("product_id", "product_name", "cost AS unit_cost")
    loc = locations.select("location_id", "city", "county", "state")
    sp = salespeople.select("salesperson_id", "salesperson_name")
    cust = distinct_customers(customers).selectExpr(
        "customer_id", "concat(customer_name, ' (', customer_id, ')') AS customer_label"
    )
    joined = (
        fact.join(prod, "product_id", how)
        .join(loc, "location_id", how)
        .join(sp, "salesperson_id", how)
        .join(cust, "customer_id", how)
    )
    unit_cost = "CAST(COALESCE(unit_cost, 0) AS DECIMAL(19,4))" if keep_orphans else "unit_cost"
    total_cost = f"CAST(quantity * {unit_cost} AS DECIMAL(38,4))"
    return joined.selectExpr(
        "order_id",
        "product_id",
        "location_id",
        "salesperson_id",
        "customer_id",
        "order_date",
        "quantity",
        "unit_price",
        "line_sales",
        f"{unit_cost} AS unit_cost",
        f"{total_cost} AS total_cost",
        f"CAST(line_sales - {total_cost} AS DECIMAL(38,4)) AS profit",
        "CAST(year(order_date) AS INT) AS year",
        "CAST(month(order_date) AS INT) AS month",
        "CAST(quarter(order_date) AS INT) AS quarter",
        "product_name",
        "city",
        "county",
        "state",
        "customer_label",
        "salesperson_name",
    )


def analysed_sales(tables: SalesTables, keep_orphans: bool = False) -> DataFrame:
    """The table every analysis reads: cleaned, id-joined, enriched sales."""
    return enrich_sales(
        clean_sales(tables.sales_orders),
        tables.products,
        tables.locations,
        tables.customers,
        tables.salespeople,
        keep_orphans=keep_orphans,
    )


def dim_date(fact: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Daily calendar from 1 January of the first sale's year to the last sale,
    gaps included, with date attributes and both week numberings."""
    days = calendar_spine(date_bounds(fact, date_col))
    attrs = calendar_attributes("date")
    return days.select("date", *[expr.alias(name) for name, expr in attrs.items()])
