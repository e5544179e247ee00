"""Ingesting raw branch workbooks: header promotion, typing and quarantine.

The typed rows are written once to a run folder (cutting the lineage of the
parse); valid rows are then published as a new version of the sales staging
table and invalid rows, with their raw cells, of the quarantine table. Sheets whose header is
not the standard one are reported; columns are mapped by header name, so
they still type correctly.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import schemas
from starledger.operators.quality import orphan_flags, sheet_headers
from starledger.plans.common import tables
from starledger.plans.storage import VersionedTable, conform, new_version
from starledger.session import output_dir, run_dir, written_once
from starledger.sources.tables import SalesTables
from starledger.sources.workbook import TYPED_COLUMNS, typed_rows

log = logging.getLogger("starledger")


def ingest_workbooks(spark: SparkSession, sheet_rows: DataFrame, staging_root: str, quarantine_root: str,
                     scratch_path: str) -> DataFrame:
    """Type every data row, publish valid rows as a new version of the
    staging table and invalid rows (with their cells) as a new version of
    the quarantine table; return all typed rows."""
    mismatched = sheet_headers(sheet_rows).where(~F.col("matches_standard")).select("source_file", "sheet")
    report = VersionedTable(spark, output_dir(spark, "quality", "sheet_headers")).write(mismatched)
    count = spark.read.parquet(report).count()
    if count:
        log.warning("%d sheets have a non-standard header (listed in %s); columns mapped by name", count, report)
    typed_rows(sheet_rows).write.parquet(scratch_path)
    typed = spark.read.parquet(scratch_path)
    VersionedTable(spark, staging_root).write(typed.where("is_valid").select(*TYPED_COLUMNS[:-1]))
    VersionedTable(spark, quarantine_root).write(typed.where("NOT is_valid"))
    return typed.select(*TYPED_COLUMNS)


def workbook_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows from raw workbook cells, with a validity flag."""
    return ingest_workbooks(
        spark,
        tables(spark, folder).sheet_rows,
        staging_root=output_dir(spark, "tables", "sales_staging"),
        quarantine_root=output_dir(spark, "quarantine", "workbook_rows"),
        scratch_path=run_dir(spark, "workbook_typed"),
    )


TYPED_ROWS_SQL = """
WITH h AS (SELECT source_file, sheet, cells AS header FROM sheet_rows WHERE row_no = 1),
d AS (
    SELECT r.source_file, r.sheet, r.row_no, r.cells, h.header FROM sheet_rows r
    LEFT JOIN h ON h.source_file = r.source_file AND h.sheet = r.sheet
    WHERE r.row_no > 1 AND len(list_filter(r.cells, lambda c: c IS NOT NULL AND trim(c) <> '')) > 0
),
t AS (
    SELECT source_file, sheet, row_no,
           NULLIF(trim(cells[list_position(header, 'Order ID')]), '') AS order_id,
           NULLIF(trim(cells[list_position(header, 'Product ID')]), '') AS product_id,
           NULLIF(trim(cells[list_position(header, 'Location ID')]), '') AS location_id,
           NULLIF(trim(cells[list_position(header, 'Sales Person ID')]), '') AS salesperson_id,
           NULLIF(trim(cells[list_position(header, 'Customer ID')]), '') AS customer_id,
           NULLIF(trim(cells[list_position(header, 'Order Date')]), '') AS d_txt,
           NULLIF(trim(cells[list_position(header, 'Quantity')]), '') AS q_txt,
           NULLIF(trim(cells[list_position(header, 'Price')]), '') AS p_txt
    FROM d
),
p AS (
    SELECT source_file, sheet, row_no, order_id, product_id, location_id, salesperson_id, customer_id,
           COALESCE(CASE WHEN regexp_full_match(d_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d_txt AS DATE) END,
                    CASE WHEN regexp_full_match(d_txt, '[+-]?[0-9]+') AND TRY_CAST(d_txt AS INTEGER) BETWEEN -693593 AND 2958465
                         THEN CAST(DATE '1899-12-30' + TRY_CAST(d_txt AS INTEGER) AS DATE) END) AS order_date,
           CASE WHEN regexp_full_match(q_txt, '[+-]?[0-9]{1,18}(\\.0*)?')
                THEN CAST(regexp_replace(q_txt, '\\.0*$', '') AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(p_txt, '[+-]?[0-9]{1,15}(\\.[0-9]{0,4})?') THEN CAST(p_txt AS DECIMAL(19,4)) END AS price
    FROM t
),
typed AS (
SELECT *, order_id IS NOT NULL AND product_id IS NOT NULL AND location_id IS NOT NULL AND salesperson_id IS NOT NULL
          AND customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AS is_valid
FROM p
)"""

WORKBOOK_SALES_INGEST_SQL = TYPED_ROWS_SQL + "\nSELECT * FROM typed"


def with_states(typed: DataFrame, masters: SalesTables) -> DataFrame:
    """Typed rows with their one ``state``: invalid, duplicate, orphan or loaded.

    Each order's first valid row is found by a grouping that merges on the map
    side and is joined back by the row's own place, which is unique, so an
    order repeated in a third of all rows does not meet in one task.
    """
    place = ["sheet", "source_file", "row_no"]
    first = typed.where("is_valid").groupBy("order_id").agg(F.min(F.struct(*place)).alias("p")).select("p.*")
    marked = typed.join(first.withColumn("_first", F.lit(True)), place, "left")
    others = marked.where("_first IS NULL").withColumn("state", F.when(F.col("is_valid"), "duplicate").otherwise("invalid"))
    known = orphan_flags(marked.where("_first"), masters.products, masters.locations, masters.salespeople, masters.customers)
    orders = known.withColumn("state", F.when(F.size("missing") > 0, "orphan").otherwise("loaded"))
    return others.drop("_first").unionByName(orders.drop("_first", "missing"))


class BranchSales(VersionedTable):
    """The sales loaded from branch workbooks and all rows set aside, as two
    tables of one version: readers see both of one run or both of the last."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, output_dir(spark, "branch_sales"))

    def replace(self, rows: DataFrame) -> None:
        version = new_version()
        sales = rows.where("state = 'loaded'").withColumns({
            "unit_price": F.col("price"), "line_sales": F.col("quantity") * F.col("price")})
        conform(sales, schemas.FACT_SALES).write.parquet(f"{self.path(version)}/fact_sales")
        rows.where("state != 'loaded'").write.parquet(f"{self.path(version)}/quarantine")
        self.publish(version)

    def read(self) -> tuple[DataFrame, DataFrame]:
        """The current sales and quarantine."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return tuple(self.spark.read.parquet(f"{self.path(version)}/{name}") for name in ("fact_sales", "quarantine"))


STATES = ("invalid", "duplicate", "orphan", "loaded")


def branch_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw branch workbooks into a sales fact in one run and account for
    every data row, sheet by sheet: the four states add up to the rows read."""
    t = tables(spark, folder)
    rows = written_once(with_states(typed_rows(t.sheet_rows), t), "branch_rows")
    BranchSales(spark).replace(rows)
    sales = F.sum(F.when(F.col("state") == "loaded", F.col("quantity") * F.col("price")))
    counts = rows.groupBy("source_file", "sheet").agg(
        F.count("*").alias("rows_read"), *[F.count_if(F.col("state") == s).alias(s) for s in STATES], sales.alias("loaded_sales"))
    return t.sheet_rows.select("source_file", "sheet").distinct().join(counts, ["source_file", "sheet"], "left").select(
        "source_file", "sheet", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_read", *STATES)],
        F.coalesce("loaded_sales", F.lit(0)).cast("decimal(38,4)").alias("loaded_sales"))


BRANCH_SALES_LOAD_SQL = TYPED_ROWS_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id, is_valid ORDER BY sheet, source_file, row_no) AS place FROM typed),
stated AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'invalid' WHEN place > 1 THEN 'duplicate'
                   WHEN product_id NOT IN (SELECT product_id FROM products) OR location_id NOT IN (SELECT location_id FROM locations)
                     OR salesperson_id NOT IN (SELECT salesperson_id FROM salespeople)
                     OR customer_id NOT IN (SELECT customer_id FROM customers) THEN 'orphan' ELSE 'loaded' END AS state
    FROM ranked
)
SELECT s.source_file, s.sheet, COUNT(t.row_no) AS rows_read, COUNT(*) FILTER (WHERE state = 'invalid') AS invalid,
       COUNT(*) FILTER (WHERE state = 'duplicate') AS duplicate, COUNT(*) FILTER (WHERE state = 'orphan') AS orphan,
       COUNT(*) FILTER (WHERE state = 'loaded') AS loaded,
       CAST(COALESCE(SUM(quantity * price) FILTER (WHERE state = 'loaded'), 0) AS DECIMAL(38,4)) AS loaded_sales
FROM (SELECT DISTINCT source_file, sheet FROM sheet_rows) s
LEFT JOIN stated t ON t.source_file = s.source_file AND t.sheet = s.sheet GROUP BY ALL"""
