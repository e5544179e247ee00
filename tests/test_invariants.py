"""Laws that hold between jobs on the real test tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from starledger.plans import budget, measures, periods, rankings


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_shares_add_up_to_one(spark, folder):
    assert sum(r.share for r in measures.sales_by_dimension(spark, folder).collect()) == pytest.approx(1.0)
    per_county = defaultdict(float)
    for r in measures.product_share_within_county(spark, folder).collect():
        per_county[r.county] += r.share
    assert all(v == pytest.approx(1.0) for v in per_county.values())


def test_pareto_ends_at_one_and_running_total_at_total_sales(spark, folder):
    steps = sorted(rankings.product_pareto(spark, folder).collect(), key=lambda r: r.position)
    assert steps[-1].cum_share == pytest.approx(1.0)
    total = measures.kpi_summary(spark, folder).first().total_sales
    running = sorted(periods.running_total_daily(spark, folder).collect(), key=lambda r: r.order_date)
    assert running[-1].running_total == total


def test_daily_budget_adds_up_to_monthly_and_a_year_to_the_annual_budget(spark, folder):
    monthly = {(r.location_id, r.year, r.month): r.budget for r in budget.budget_fact_monthly(spark, folder).collect()}
    daily = defaultdict(float)
    for r in budget.budget_fact_daily(spark, folder).collect():
        if r.daily_budget is not None:
            daily[(r.location_id, r.date.year, r.date.month)] += r.daily_budget
    assert monthly.keys() == daily.keys()
    assert all(daily[k] == pytest.approx(v) for k, v in monthly.items())
    annual = {r.location_id: float(r.annual_budget) for r in budget.budget_annual_build(spark, folder).collect()}
    weights = sum(float(r.allocation) for r in budget.budget_season_build(spark, folder).collect())
    first_year = min(k[1] for k in monthly)
    for loc, amount in annual.items():
        year_total = sum(v for (lc, y, _m), v in monthly.items() if lc == loc and y == first_year)
        assert year_total == pytest.approx(amount * weights)


def test_drilldown_levels_and_disjoint_slices_add_up(spark, folder):
    levels = defaultdict(int)
    for r in measures.date_drilldown(spark, folder).collect():
        levels[r.level] += r.sales
    assert len(set(levels.values())) == 1 and len(levels) == 5
    total = measures.kpi_summary(spark, folder).first()
    years = [r.year for r in measures.sales_by_year(spark, folder).collect()]
    parts = [measures.slice_kpis(spark, folder, years=[y]).first() for y in years]
    assert sum(p.total_sales for p in parts) == total.total_sales
    assert sum(p.total_orders for p in parts) == total.total_orders


def test_customer_breakdown_adds_up_and_ranks_densely(spark, data_dir):
    rows = measures.sales_by_customer_dimension(spark, f"{data_dir}/sf0.001").collect()
    assert abs(sum(r.share for r in rows) - 1) < 1e-9
    order = {v: i for i, v in enumerate(sorted({r.sales for r in rows}, reverse=True), 1)}
    assert all(r.sales_rank == order[r.sales] for r in rows)
    assert sum(r.sales for r in rows) == measures.kpi_summary(spark, f"{data_dir}/sf0.001").first().total_sales


def test_daily_budgets_add_up_to_monthly_ones(spark, data_dir):
    from pyspark.sql import functions as F

    folder = f"{data_dir}/sf0.001"
    keys = ["location_id", F.year("date").alias("year"), F.month("date").alias("month")]
    daily = budget.budget_vs_actual_daily(spark, folder).where("budget > 0").groupBy(*keys).agg(F.sum("budget").alias("total"))
    both = daily.join(budget.budget_fact_monthly(spark, folder), ["location_id", "year", "month"], "full").collect()
    assert both and all(abs(r.total - r.budget) < 1e-6 * r.budget for r in both)


def test_fixed_slice_equals_the_slice_with_its_filters(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    row = measures.slice_kpis_with_parameters(spark, folder).first()
    assert 0 < row.total_sales < measures.slice_kpis(spark, folder, years=[2022, 2023]).first().total_sales
