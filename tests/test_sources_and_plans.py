"""Workbook typing, CSV round trips, approximate aggregates within their
stated error, and plan shape: no Python in the jobs, filters at the scan."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from starledger import schemas
from starledger.plans import ingest, measures, rankings
from starledger.plans.storage import VersionedTable
from starledger.sources.csv_export import export_and_check
from starledger.sources.workbook import typed_rows
from tests.oracle import duck_rows

HEADER = ["Order ID", "Product ID", "Location ID", "Sales Person ID", "Customer ID", "Order Date", "Quantity", "Price"]


def test_workbook_rows_are_typed_by_header_name(spark):
    # Made-up sheet cells: one standard sheet, one with swapped columns and a Notes column.
    swapped = ["Order ID", "Product ID", "Location ID", "Sales Person ID", "Customer ID", "Order Date", "Price",
               "Quantity", "Notes"]
    rows = [
        ("a.xlsx", "2022 Sales", 1, HEADER),
        ("a.xlsx", "2022 Sales", 2, [" O1 ", "P1", "L1", "S1", "C1", "2022-01-05", "3.0", "620.00"]),
        ("a.xlsx", "2022 Sales", 3, ["O2", "P1", "L1", "S1", "C1", "44927", "n/a", "620"]),
        ("a.xlsx", "2022 Sales", 4, ["O3", "P1", "L1", "S1", "C1", "2022-02-30", "2", "TBD"]),
        ("a.xlsx", "2022 Sales", 5, ["O4", "P1", "L1", "S1", "C1", "2022-01-05", "2"]),
        ("a.xlsx", "2022 Sales", 6, [None, "", "  "]),
        ("b.xlsx", "2023 Sales", 1, swapped),
        ("b.xlsx", "2023 Sales", 2, ["O5", "P2", "L2", "S2", "C2", "2023-03-01", "99.5", "4", "rush"]),
    ]
    df = spark.createDataFrame(rows, schemas.SHEET_ROWS)
    out = {r.row_no if r.source_file == "a.xlsx" else 100 + r.row_no: r for r in typed_rows(df).collect()}
    assert sorted(out) == [2, 3, 4, 5, 102]
    assert (out[2].order_id, out[2].quantity, out[2].price, out[2].is_valid) == ("O1", 3, Decimal("620.0000"), True)
    assert (out[3].order_date, out[3].quantity, out[3].is_valid) == (dt.date(2023, 1, 1), None, False)
    assert (out[4].order_date, out[4].price, out[4].is_valid) == (None, None, False)
    assert (out[5].price, out[5].is_valid) == (None, False)
    assert (out[102].quantity, out[102].price, out[102].is_valid) == (4, Decimal("99.5000"), True)


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up values with separators, quotes, line breaks and surrounding spaces.
    rows = [("C1", 'Ann, "the" Ace', "Ann (C1)"), ("C2", " lead and trail ", None), ("C3", "two\nlines", ""),
            ("C4", None, None)]
    df = spark.createDataFrame(rows, schemas.DIM_CUSTOMER)
    result = export_and_check(spark, "dim_customer", df, schemas.DIM_CUSTOMER, f"{scratch_dir}/csv").first()
    assert (result.rows_written, result.round_trip_ok) == (4, True)


def test_ingest_publishes_valid_rows_and_quarantines_the_rest(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = ingest.ingest_workbooks(
        spark, spark.read.parquet(f"{folder}/sheet_rows.parquet"), f"{scratch_dir}/staging",
        f"{scratch_dir}/quarantine", f"{scratch_dir}/typed",
    )
    total = rows.count()
    valid = VersionedTable(spark, f"{scratch_dir}/staging").read().count()
    invalid = VersionedTable(spark, f"{scratch_dir}/quarantine").read()
    assert valid + invalid.count() == total
    assert "cells" in invalid.columns


def test_approximate_monthly_customers_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    approx = {r.month_start: r.approx_customers
              for r in measures.approx_monthly_active_customers(spark, folder).collect()}
    cols, exact = duck_rows(folder, measures.ANALYSED_SALES_SQL + """
        SELECT CAST(date_trunc('month', order_date) AS DATE), COUNT(DISTINCT customer_id) FROM analysed GROUP BY 1""")
    assert len(exact) == len(approx)
    for month, n in exact:
        assert abs(approx[month] - n) <= 0.05 * n


def test_approximate_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.location_id: r for r in measures.approx_order_value_quantiles_by_location(spark, folder).collect()}
    _, values = duck_rows(folder, measures.ANALYSED_SALES_SQL + """
        SELECT location_id, LIST(CAST(line_sales AS DOUBLE) ORDER BY line_sales) FROM analysed GROUP BY 1""")
    for loc, vals in values:
        n = len(vals)
        assert got[loc].orders == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[loc].p50), (0.9, got[loc].p90), (0.99, got[loc].p99)):
            rank = math.ceil(q * n)
            allowed = set(vals[max(0, rank - 1 - tol):min(n, rank + tol)])
            assert v in allowed


def test_plans_have_no_python_and_push_filters_to_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (measures.kpi_summary, rankings.top_products, measures.date_drilldown):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
    scan = measures.kpi_summary(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id)" in scan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = sorted(rankings.product_pareto(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(rankings.product_pareto(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after
    assert max(r.cum_share for r in after) == pytest.approx(1.0)


def test_comparing_tables_moves_each_row_once(spark):
    """Copies and nulls count; no join deals the rows a second time."""
    from starledger.sources.csv_export import same_rows

    rows = [("a", 1), ("a", 1), (None, 2), ("", None)]
    table = spark.createDataFrame(rows, "k string, n int")
    same = same_rows(table, spark.createDataFrame(rows[::-1], "k string, n int"))
    assert same.first()[0]
    assert "Join" not in same._jdf.queryExecution().executedPlan().toString()
    for other in (rows[1:], rows + rows[:1], rows[1:] + [(None, 2)], rows[:3] + [(None, None)]):
        assert not same_rows(table, spark.createDataFrame(other, "k string, n int")).first()[0]
    assert same_rows(table.limit(0), table.limit(0)).first()[0]
