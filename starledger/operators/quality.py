"""Data-quality measurements over the raw tables.

Each check is one or two aggregates over a table; results are small metric
tables that a pipeline logs or stores next to the model it built.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.clean import complete_rows
from starledger.schemas import ORDER_COLUMNS, PROVENANCE_COLUMNS

STANDARD_HEADER = [
    "Order ID",
    "Product ID",
    "Location ID",
    "Sales Person ID",
    "Customer ID",
    "Order Date",
    "Quantity",
    "Price",
]


def sheet_headers(sheet_rows: DataFrame) -> DataFrame:
    """Per sheet: its header row as given, whether it is the standard one and
    its number of data rows."""
    headers = sheet_rows.where(F.col("row_no") == 1).select("source_file", "sheet", F.col("cells").alias("header"))
    counts = sheet_rows.groupBy("source_file", "sheet").agg(
        F.count_if(F.col("row_no") > 1).cast("bigint").alias("data_rows")
    )
    standard = F.array(*[F.lit(h) for h in STANDARD_HEADER])
    return counts.join(headers, ["source_file", "sheet"], "left").select(
        "source_file",
        "sheet",
        "header",
        F.coalesce(F.col("header") == standard, F.lit(False)).alias("matches_standard"),
        "data_rows",
    )


def name_collisions(customers: DataFrame) -> DataFrame:
    """Customer ids against distinct names: names do not identify customers."""
    distinct = customers.dropDuplicates(["customer_id"])
    per_name = (
        distinct.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("ids"))
    )
    shared = per_name.agg(
        F.count(F.lit(1)).alias("distinct_names"),
        F.coalesce(F.sum(F.when(F.col("ids") > 1, F.col("ids"))), F.lit(0)).cast("bigint").alias("ids_sharing_name"),
    )
    ids = distinct.agg(
        F.count(F.lit(1)).alias("customer_ids"),
        F.count_if(F.col("customer_name").isNull()).cast("bigint").alias("null_names"),
    )
    return ids.crossJoin(shared).select("customer_ids", "distinct_names", "ids_sharing_name", "null_names")


def geo_counts(locations: DataFrame) -> DataFrame:
    return locations.agg(
        F.count_distinct("state").alias("states"),
        F.count_distinct("county").alias("counties"),
        F.count_distinct("city").alias("city_names"),
        F.count(F.lit(1)).alias("locations"),
        F.array_sort(F.collect_set("state")).alias("state_list"),
    )


def budget_checks(budget_sheet: DataFrame, locations: DataFrame) -> DataFrame:
    """Budget ids, unknown ones, kept ones, budget-less locations and the
    allocation sum, in one row."""
    loc_ids = locations.select("location_id")
    ids = budget_sheet.where(F.col("location_id").isNotNull()).select("location_id")
    marked = ids.join(loc_ids.withColumn("_known", F.lit(True)), "location_id", "left")
    counts = marked.agg(
        F.count(F.lit(1)).alias("budget_ids"),
        F.count_if(F.col("_known").isNull()).cast("bigint").alias("orphan_ids"),
    )
    without = loc_ids.join(ids, "location_id", "left_anti").agg(
        F.count(F.lit(1)).alias("locations_without_budget")
    )
    alloc = budget_sheet.agg(
        F.coalesce(F.sum("monthly_allocation"), F.lit(0)).cast("decimal(19,6)").alias("allocation_sum")
    )
    return counts.crossJoin(without).crossJoin(alloc).select(
        "budget_ids",
        "orphan_ids",
        (F.col("budget_ids") - F.col("orphan_ids")).alias("kept_ids"),
        "locations_without_budget",
        "allocation_sum",
    )


def label_mismatches(budget_sheet: DataFrame, locations: DataFrame) -> DataFrame:
    """Known budget locations whose label differs from the city name; a null
    on one side only counts as different."""
    return (
        budget_sheet.where(F.col("location_id").isNotNull())
        .select("location_id", F.col("name").alias("budget_label"))
        .join(locations.select("location_id", "city"), "location_id")
        .where(~F.col("budget_label").eqNullSafe(F.col("city")))
    )


def redundant_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Constant columns and always-equal pairs of same-typed columns, null
    counting as a value. One aggregate pass over the table."""
    cols = df.columns
    types = dict(df.dtypes)
    checks = []
    for c in cols:
        constant = (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))) <= 1
        checks.append((c, None, "constant", constant))
    for a, b in combinations(cols, 2):
        if types[a] == types[b]:
            checks.append((a, b, "equal", F.coalesce(F.bool_and(F.col(a).eqNullSafe(F.col(b))), F.lit(True))))
    flags = df.agg(*[expr.alias(f"_c{i}") for i, (_, _, _, expr) in enumerate(checks)])
    rows = F.array(*[
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).cast("string").alias("column_b"),
            F.lit(kind).alias("kind"),
            F.col(f"_c{i}").alias("hit"),
        )
        for i, (a, b, kind, _) in enumerate(checks)
    ])
    return (
        flags.select(F.explode(rows).alias("r"))
        .where(F.col("r.hit"))
        .select(F.lit(table_name).alias("table_name"), "r.column_a", "r.column_b", "r.kind")
    )


def _presence(master: DataFrame, key: str, flag: str) -> DataFrame:
    return master.select(key).distinct().withColumn(flag, F.lit(True))


def orphan_flags(fact: DataFrame, products: DataFrame, locations: DataFrame, salespeople: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """The fact with a ``missing`` array naming each dimension whose id is unknown."""
    marked = (
        fact.join(_presence(products, "product_id", "_p"), "product_id", "left")
        .join(_presence(locations, "location_id", "_l"), "location_id", "left")
        .join(_presence(salespeople, "salesperson_id", "_s"), "salesperson_id", "left")
        .join(_presence(customers, "customer_id", "_c"), "customer_id", "left")
    )
    missing = F.array_compact(
        F.array(
            F.when(F.col("_p").isNull(), F.lit("product")),
            F.when(F.col("_l").isNull(), F.lit("location")),
            F.when(F.col("_s").isNull(), F.lit("salesperson")),
            F.when(F.col("_c").isNull(), F.lit("customer")),
        )
    )
    return marked.withColumn("missing", missing).drop("_p", "_l", "_s", "_c")


def null_counts(sales_orders: DataFrame) -> DataFrame:
    """One row with the null count of each order column, named null_<column>."""
    return sales_orders.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}") for c in ORDER_COLUMNS]
    )


CONTENT_COLUMNS = [c for c in ORDER_COLUMNS if c != "order_id"]


def conflicting_orders(sales_orders: DataFrame) -> DataFrame:
    """Orders whose complete rows differ in content: how many versions there
    are, the columns that differ, and the sales of the first row by place and
    of the latest row by arrival.

    Rows are reduced to one per order and content, then to one per order.
    Both steps keep only counts, extremes and two rows, so they merge on the
    map side and an order repeated millions of times is never gathered.
    """
    place = [F.col(c) for c in PROVENANCE_COLUMNS]
    sales = (F.col("quantity") * F.col("price")).cast("decimal(38,4)").alias("sales")
    versions = complete_rows(sales_orders).groupBy("order_id", *CONTENT_COLUMNS).agg(
        F.min(F.struct(*place)).alias("first"), F.max(F.struct("loaded_at", *place)).alias("latest"))
    orders = versions.groupBy("order_id").agg(
        F.count("*").alias("versions"),
        F.array_compact(F.array(*[F.when(F.min(c) != F.max(c), F.lit(c)) for c in CONTENT_COLUMNS])).alias("differing"),
        F.min_by(sales, "first").alias("kept_sales"), F.max_by(sales, "latest").alias("latest_sales"))
    return orders.where("versions > 1")
