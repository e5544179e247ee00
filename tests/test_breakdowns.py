"""Profiles, report tables and the exact order of margins on small tables."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from starledger.plans import customers, measures, rankings, reports
from tests.tables import sale, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    sales = [sale("O1", "2022-01-05", 2), sale("O2", "2022-04-05", 1), sale("O3", "2023-04-06", 3, customer="C2"),
             sale("O4", "2024-01-07", 1, product="P2")]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("tables")), sales,
        customers=[{"customer_id": "C1", "customer_name": "Ann"}, {"customer_id": "C2", "customer_name": "Ann"}],
        products=[{"product_id": "P1", "product_name": "Gear 1", "cost": Decimal(60)},
                  {"product_id": "P2", "product_name": "Gear 2", "cost": None}])


def test_profiles_tell_members_apart_by_id(spark, folder):
    rows = {(r.dimension, r.member_id): r for r in measures.entity_profile_customers(spark, folder).collect()}
    assert set(rows) == {("customer", "C1"), ("customer", "C2"), ("salesperson", "S1"), ("location", "L1")}
    first = rows["customer", "C1"]
    assert (first.sales, first.profit, first.orders) == (400, 120, 3)  # a line of unknown cost adds no profit
    assert [(m.year_month, m.sales) for m in first.monthly] == [("2022-01", 200), ("2022-04", 100), ("2024-01", 100)]
    assert rows["location", "L1"].sales == rows["salesperson", "S1"].sales == 700


def test_margins_order_beyond_the_digits_of_a_double(spark):
    thirds = [("a", "1", "3"), ("b", "333333333333333.3333", "1000000000000000"), ("c", "-2", "3"), ("d", "-0.6667", "1")]
    df = spark.createDataFrame([(k, Decimal(p), Decimal(s)) for k, p, s in thirds], "k string, p decimal(38,4), s decimal(38,4)")
    assert [r.k for r in rankings._with_quotient(df, "p", "s").orderBy("_m").collect()] == ["d", "c", "b", "a"]


def test_every_management_question_has_its_answer(spark, folder):
    rows = reports.management_answers(spark, folder).collect()
    value = {(r.question, r.metric): r for r in rows}
    assert value[1, "total_sales"].value == 700
    assert value[11, "customers"].value == 2
    assert value[16, "states"].label == "State"
    assert (3, "gross_margin") in value and (15, "top_salespeople_by_orders") in value


def test_chart_points_are_keyed_by_id(spark, folder):
    rows = reports.dashboard_chart_data(spark, folder).collect()
    points = [(r.page, r.chart, r.series, r.category) for r in rows]
    assert len(points) == len(set(points))
    quarters = {(r.series, r.category): r.value for r in rows if r.chart == "quarterly_by_year"}
    assert quarters == {("2022", "1"): 200, ("2022", "2"): 100, ("2023", "2"): 300, ("2024", "1"): 100}


def test_product_pairs_equal_a_count_over_customers(spark, tmp_path):
    """Repeated purchases, a customer with every product, one with a single
    product, a copied row, an unknown customer and a row without a product."""
    draw = random.Random(5)
    products = ["P1", "P10", "P2", "p1", "Pé"]
    bought = [(f"C{draw.randrange(12)}", draw.choice(products[:4])) for _ in range(40)] + [("C12", p) for p in products] + [("C13", "P2")]
    sales = [sale(f"O{i}", "2023-02-01", draw.choice([0, 1, 5]), customer=c, product=p, row_no=i) for i, (c, p) in enumerate(bought)]
    sales += [sales[0], sale("X1", "2023-02-01", customer="unknown"), sale("X2", "2023-02-01", product=None)]
    folder = write_tables(
        spark, str(tmp_path), sales, customers=[{"customer_id": f"C{i}", "customer_name": None} for i in (*range(14), 3)],
        products=[{"product_id": p, "product_name": p, "cost": Decimal(1)} for p in products])
    baskets = {c: {p for owner, p in bought if owner == c} for c, _ in bought}
    single = Counter(p for basket in baskets.values() for p in basket)
    both = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    found = {(r.product_a, r.product_b): r for r in customers.product_pairs_by_customer(spark, folder).collect()}
    assert {pair: r.customers_both for pair, r in found.items()} == both
    for (a, b), r in found.items():
        assert (r.customers_a, r.customers_b) == (single[a], single[b])
        assert r.lift == pytest.approx(both[a, b] * len(baskets) / (single[a] * single[b]))
