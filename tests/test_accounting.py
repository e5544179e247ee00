"""Every row is accounted for: loads, conflicts, unknown ids, ranks and medians
on small tables with nulls, ties and repeated rows."""

from __future__ import annotations

import logging
import random
import statistics
from decimal import Decimal

import pytest

from starledger.operators import ranking
from starledger.operators.budget import budget_from_sales
from starledger.operators.model import analysed_sales
from starledger.plans import customers, history, ingest, model, quality, rankings
from starledger.sources.tables import load_tables
from tests.oracle import duck_rows
from tests.tables import sale, write_tables

HEADER = ["Order ID", "Product ID", "Location ID", "Sales Person ID", "Customer ID", "Order Date", "Quantity", "Price"]


def book(name: str, *rows: list, header: list[str] = HEADER) -> list[dict]:
    return [{"source_file": name, "sheet": "2023 Sales", "row_no": i + 1, "cells": cells} for i, cells in enumerate([header, *rows])]


def line(order: str, day: str = "2023-05-01", location: str = "L1", quantity: str = "2") -> list:
    return [order, "P1", location, "S1", "C1", day, quantity, "10"]


def test_every_row_of_a_branch_workbook_gets_one_state(spark, tmp_path):
    cells = (book("a.xlsx", line("B1"), line("B2", location="l1"), line("B2"), line("B3", quantity="TBD"), [None, " "], line("B4", "-5"))
             + book("b.xlsx", line("B1"), line("B3"), line("B5", "99999999999")) + book("c.xlsx"))
    folder = write_tables(spark, str(tmp_path / "t"), [], sheet_rows=cells)
    report = {r.source_file: tuple(r)[2:] for r in ingest.branch_sales_load(spark, folder).collect()}
    # rows read, invalid, duplicate, orphan, loaded, sales
    assert report == {"a.xlsx": (5, 1, 1, 1, 2, 40), "b.xlsx": (3, 1, 1, 0, 1, 20), "c.xlsx": (0, 0, 0, 0, 0, 0)}
    for _ in range(2):  # a rerun replaces both tables
        sales, aside = ingest.BranchSales(spark).read()
        assert sorted(r.order_id for r in sales.collect()) == ["B1", "B3", "B4"]
        assert sorted(r.state for r in aside.collect()) == ["duplicate", "duplicate", "invalid", "invalid", "orphan"]
        ingest.branch_sales_load(spark, folder)


def test_a_failed_load_leaves_the_last_pair_of_tables(spark, tmp_path):
    ingest.branch_sales_load(spark, write_tables(spark, str(tmp_path / "t"), [], sheet_rows=book("a.xlsx", line("B1"), line("B1"))))
    rows = spark.createDataFrame([("loaded", "x")], "state string, quantity string").selectExpr(
        "*", "raise_error('stopped on purpose') AS price")
    with pytest.raises(Exception):
        ingest.BranchSales(spark).replace(rows)
    sales, aside = ingest.BranchSales(spark).read()
    assert (sales.count(), aside.count()) == (1, 1)


def test_a_sheet_without_prices_is_named_with_its_rows(spark, tmp_path, caplog):
    rows = [sale("O1", "2022-01-05"), sale("O1", "2022-01-05"), sale("O2", "2022-01-06", None), sale("O3", "2022-01-06", price=None),
            sale("O4", "2023-01-05", price=None), sale("O5", "2023-01-05", price=None), sale("O1", "2024-01-05", 7)]
    folder = write_tables(spark, str(tmp_path / "t"), rows)
    with caplog.at_level(logging.WARNING, "starledger"):
        report = {r.sheet: r for r in model.sales_fact_load_report(spark, folder).collect()}
    assert [m for m in caplog.messages if "lacks" in m] == ["sheet 2023 Sales of book.xlsx lacks price: its 2 rows are dropped"]
    first = report["2022 Sales"]
    assert (first.rows_read, first.incomplete, first.repeated, first.loaded, first.missing_columns) == (4, 2, 1, 1, [])
    assert report["2023 Sales"].missing_columns == ["price"] and report["2023 Sales"].loaded_sales == 0
    assert (report["2024 Sales"].repeated, report["2024 Sales"].loaded) == (1, 0)


def test_conflicting_orders(spark, tmp_path):
    rows = [sale("O1", "2022-01-05", 1, row_no=2, loaded_at="2022-01-09"), sale("O1", "2022-01-05", 1, row_no=2, loaded_at="2022-01-09"),
            sale("O1", "2022-01-05", 3, customer="C2", row_no=5, loaded_at="2022-01-07"),
            sale("O1", "2022-01-05", 4, row_no=7, loaded_at="2022-01-09"),
            sale("O2", "2022-01-05", row_no=3), sale("O2", "2022-01-05", row_no=9), sale("O2", "2022-01-05", None, row_no=10)]
    folder = write_tables(spark, str(tmp_path / "t"), rows)
    found = quality.duplicate_order_conflicts(spark, folder).collect()
    assert [tuple(r) for r in found] == [("O1", 3, ["customer_id", "quantity"], 100, 400)]


def test_unknown_ids_suggest_only_one_clear_master(spark, tmp_path):
    places = [{"location_id": x} for x in ("L1", "L2", "l2", "É1")]
    rows = [sale(f"O{i}", "2022-01-05", location=x, product="p1 ") for i, x in enumerate(["L1", "\tl1", "L2 ", "é1", "L1 ", "L1 "])]
    folder = write_tables(spark, str(tmp_path / "t"), rows, locations=places)
    found = {(r.dimension, r.orphan_id): (r.orders, r.suggested_id) for r in quality.orphan_id_repair(spark, folder).collect()}
    assert found == {("product", "p1 "): (6, "P1"), ("location", "\tl1"): (1, "L1"), ("location", "L1 "): (2, "L1"),
                     ("location", "L2 "): (1, None), ("location", "é1"): (1, None)}


@pytest.mark.parametrize("share_tied", [0.0, 0.5, 1.0])
def test_ranks_within_groups_equal_a_sort(spark, share_tied):
    rng = random.Random(7)
    rows = [(g, i, 0 if rng.random() < share_tied else rng.randrange(-50, 200)) for g in "abc" for i in range(rng.choice([1, 90, 400]))]
    ranked = ranking.dense_rank_within(spark.createDataFrame(rows, "g string, i int, v int"), ["g"], "v", "r", "i").collect()
    assert len(ranked) == len(rows)
    order = {g: sorted({v for h, _, v in rows if h == g}, reverse=True) for g in "abc"}
    assert all(order[r.g][r.r - 1] == r.v for r in ranked)


def test_members_without_sales_rank_as_zero(spark, tmp_path):
    rows = [sale("O1", "2022-06-30", 1), sale("O2", "2022-06-24", 2), sale("O3", "2022-06-23", 4), sale("O4", "2022-06-30", -5, customer="C3")]
    folder = write_tables(spark, str(tmp_path / "t"), rows, customers=[{"customer_id": c} for c in ("C1", "C2", "C2", "C3")])
    found = {(r.days, r.member_id): (r.sales, r.sales_rank) for r in rankings.recent_member_ranks(spark, folder).where(
        "dimension = 'customer'").collect()}
    assert len(found) == 18
    assert [found[7, c] for c in ("C1", "C2", "C3")] == [(300, 1), (0, 2), (-500, 3)]
    assert found[14, "C1"] == (700, 1)


@pytest.mark.parametrize("values", [[5], [5, 5, 5, 9], [1, 2], [3, 1, 2], [0, 10**15, 0.0001, -7], list(range(1001)), []])
def test_median_by_counting_equals_a_sort(spark, values):
    exact = [Decimal(str(v)) for v in values]
    df = spark.createDataFrame([(v, float(v)) for v in exact] + [(None, float("nan"))], "d decimal(38,4), f double")
    expected = statistics.median(exact) if exact else None
    assert ranking.exact_median(df, "d") == expected
    assert ranking.exact_median(df, "f") == (None if expected is None else pytest.approx(float(expected), rel=1e-15))


def test_budget_from_sales_covers_every_location(spark, tmp_path):
    rows = [sale("O1", "2022-01-05", 1), sale("O2", "2023-03-05", 2), sale("O3", "2023-01-05", 1), sale("O4", "2024-07-01", 9)]
    folder = write_tables(spark, str(tmp_path / "t"), rows, locations=[{"location_id": "L1"}, {"location_id": "L2"}])
    t = load_tables(spark, folder)
    found = {(r.location_id, r.month): r for r in budget_from_sales(analysed_sales(t), t.locations).collect()}
    assert len(found) == 24
    assert (found["L1", 1].weight, found["L1", 1].annual_budget, found["L1", 1].budget) == (0.5, 300, 150)
    assert sum(r.weight for (place, _), r in found.items() if place == "L2") == 1
    assert {r.budget for (place, _), r in found.items() if place == "L2"} == {0}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_active_customers_are_near_the_exact_count(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    exact = {tuple(r[:3]): r[3] for r in duck_rows(folder, customers.ACTIVE_CUSTOMERS_EXACT_SQL)[1]}
    found = {tuple(r)[:3]: r.approx_customers for r in customers.active_customers_any_period(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_sales_as_reported_before_an_earlier_row_arrived(spark, tmp_path):
    rows = [sale("O1", "2022-01-05", 3, row_no=9, loaded_at="2022-01-10"), sale("O1", "2022-02-05", 1, row_no=4, loaded_at="2022-03-10"),
            sale("O1", "2022-02-05", 8, row_no=7, loaded_at="2022-04-10"), sale("O2", "2022-01-07", 2, loaded_at="2022-01-31T23:59:59")]
    rows = [r | {"sheet": "2022 Sales"} for r in rows]
    folder = write_tables(spark, str(tmp_path / "t"), rows)
    found = [(f"{r.as_of:%m-%d}", r.order_month.month, r.orders, r.sales, r.change)
             for r in history.monthly_sales_as_reported(spark, folder).orderBy("as_of", "order_month").collect()]
    assert found == [("01-31", 1, 2, 500, 500), ("02-28", 1, 2, 500, 0), ("03-31", 1, 1, 200, -300), ("03-31", 2, 1, 100, 100),
                     ("04-30", 1, 1, 200, 0), ("04-30", 2, 1, 100, 0)]


def test_cohorts_have_a_row_for_every_month(spark, tmp_path):
    rows = [sale("O1", "2022-01-31"), sale("O2", "2022-03-01", 0), sale("O3", "2022-03-31", customer="C2"), sale("O4", "2022-01-02", customer="C3")]
    folder = write_tables(spark, str(tmp_path / "t"), rows, customers=[{"customer_id": c} for c in ("C1", "C2", "C3", "C4")])
    found = customers.customer_cohort_retention(spark, folder).orderBy("cohort_month", "months_since").collect()
    assert [(r.cohort_month.month, *tuple(r)[1:]) for r in found] == [(1, 0, 2, 2, 1, 200), (1, 1, 2, 0, 0, 0), (1, 2, 2, 1, 0.5, 0), (3, 0, 1, 1, 1, 100)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_of_earlier_months(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    rows = history.sales_forecast_by_location(spark, folder).collect()
    assert len(rows) == 80 * 12 and all(r.forecast >= 0 for r in rows)
    error = sum(abs(r.forecast - float(r.actual)) for r in rows if r.actual is not None)
    assert error < duck_rows(folder, history.MEAN_FORECAST_ERROR_SQL)[1][0][0]
