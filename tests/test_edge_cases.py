"""Hand-computed cases for the rules the jobs follow, on tiny tables built
by each test (names, ids and amounts are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starledger.operators.clean import clean_sales
from starledger.plans import budget, measures, model, periods, quality, rankings
from starledger.sources.tables import load_tables
from tests.tables import sale, write_tables

D = Decimal


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_nulls_drop_before_duplicates_and_least_row_survives(spark, scratch_dir):
    sales = [
        sale("O1", "2022-01-05", qty=None, row_no=2),
        sale("O1", "2022-01-05", qty=2, row_no=3),
        sale("O1", "2022-01-05", qty=3, row_no=4),
        sale("O2", "2022-01-05", customer=None, row_no=5),
    ]
    folder = write_tables(spark, scratch_dir, sales)
    fact = clean_sales(load_tables(spark, folder).sales_orders).collect()
    assert [(r.order_id, r.quantity) for r in fact] == [("O1", 2)]
    counts = quality.fact_row_counts(spark, folder).first()
    assert (counts.raw_rows, counts.complete_rows, counts.clean_rows, counts.duplicates_removed) == (4, 2, 1, 1)


def test_unknown_product_costs_nothing_when_orphans_are_kept(spark, scratch_dir):
    sales = [sale("O1", "2022-01-05", price="100"), sale("O2", "2022-01-06", price="100", product="P9")]
    folder = write_tables(spark, scratch_dir, sales)
    kept = measures.kpi_summary_keep_orphans(spark, folder).first()
    assert (kept.total_sales, kept.gross_profit, kept.orphan_product_sales) == (D("200"), D("140"), D("100"))
    inner = measures.kpi_summary(spark, folder).first()
    assert (inner.total_sales, inner.gross_profit) == (D("100"), D("40"))


def test_week_numbers_iso_and_january_first(spark, scratch_dir):
    sales = [sale("O1", "2021-01-01"), sale("O2", "2023-01-01")]
    folder = write_tables(spark, scratch_dir, sales)
    cal = rows_by(model.dim_date_build(spark, folder), "date")
    picks = {d: (cal[dt.date.fromisoformat(d)].iso_week, cal[dt.date.fromisoformat(d)].week_of_year)
             for d in ["2021-01-01", "2021-01-04", "2022-01-01", "2022-01-03", "2023-01-01"]}
    assert picks == {"2021-01-01": (53, 1), "2021-01-04": (1, 2), "2022-01-01": (52, 1), "2022-01-03": (1, 2),
                     "2023-01-01": (52, 1)}
    first = cal[dt.date(2021, 1, 1)]
    assert (first.quarter, first.month_name, first.month_short, first.year_month, first.year_quarter,
            first.year_month_sort, first.day_name, first.day_of_week) == (
        "Q1", "January", "Jan", "2021-01", "2021-Q1", 202101, "Fri", 5)


def test_partial_last_month_is_pro_rated_and_days_add_up(spark, scratch_dir):
    season = [{"location_id": "L1", "name": "x", "revenue": D("31000"), "month": "Mar", "month_number": 3,
               "monthly_allocation": D("0.10")}]
    folder = write_tables(spark, scratch_dir, [sale("O1", "2021-03-15")], budget_sheet=season)
    monthly = rows_by(budget.budget_fact_monthly(spark, folder), "month")
    assert list(monthly) == [3]
    assert monthly[3].budget == pytest.approx(1500.0)
    daily = [r for r in budget.budget_fact_daily(spark, folder).collect() if r.date.month == 3]
    assert len(daily) == 15 and all(r.daily_budget == pytest.approx(100.0) for r in daily)
    january = [r for r in budget.budget_fact_daily(spark, folder).collect() if r.date.month == 1]
    assert all(r.daily_budget is None for r in january)


def test_budget_status_and_counts(spark, scratch_dir):
    locations = [{"location_id": f"L{i}", "city": f"T{i}", "county": "C", "state": "S", "population": 1000}
                 for i in range(1, 6)]
    sheet = [{"location_id": f"L{i}", "name": "x", "revenue": D("1200")} for i in range(1, 5)]
    sheet += [{"location_id": "LX", "name": "orphan", "revenue": D("5")}]
    sheet[0].update({"month": "Jan", "month_number": 1, "monthly_allocation": D("1")})
    # Budget 100 for January 2021 at L1-L4; L5 has none. Actuals: 100, 90, 89, none, 50.
    sales = [sale("A", "2021-01-10", qty=1, price="100", location="L1"),
             sale("B", "2021-01-10", qty=1, price="90", location="L2"),
             sale("C", "2021-01-10", qty=1, price="89", location="L3"),
             sale("E", "2021-01-10", qty=1, price="50", location="L5"),
             sale("F", "2022-01-02", qty=1, price="1", location="L1")]
    for s in sheet[:4]:
        s["revenue"] = D("100")
    folder = write_tables(spark, scratch_dir, sales, locations=locations, budget_sheet=sheet)
    by_loc = rows_by(budget.budget_by_location(spark, folder), "location_id")
    assert {k: v.status for k, v in by_loc.items()} == {
        "L1": "Met / Exceeded", "L2": "Near target", "L3": "Missed", "L4": "Missed", "L5": "No budget"}
    counts = budget.budget_status_counts(spark, folder).first()
    assert (counts.above, counts.below, counts.no_budget, counts.lowest_achievement) == (1, 3, 1, 0.0)
    variance = {r.location_id: r.actual - r.budget for r in by_loc.values()}
    assert variance == {"L1": 0, "L2": -10, "L3": -11, "L4": -100, "L5": 50}
    orphans = quality.budget_orphan_rows(spark, folder).collect()
    assert [r.location_id for r in orphans] == ["LX"]


def test_empty_slice_gives_zero_sums_and_null_ratios(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, [sale("O1", "2022-01-05")])
    row = measures.slice_kpis(spark, folder, product_ids=[]).first()
    assert (row.total_sales, row.total_orders, row.total_quantity, row.active_customers) == (0, 0, 0, 0)
    assert row.gross_margin is None and row.avg_order_value is None and row.avg_line_price is None
    assert measures.slice_kpis(spark, folder).first() == measures.kpi_summary(spark, folder).first()


def _products(n):
    return [{"product_id": f"P{i}", "product_name": f"Gear {i}", "cost": D("0"), "current_price": D("1")}
            for i in range(1, n + 1)]


def test_pareto_ties_and_dense_ranks(spark, scratch_dir):
    sales = [sale(f"O{i}", "2022-01-05", qty=1, price=p, product=f"P{i}")
             for i, p in enumerate(["50", "20", "20", "10"], start=1)]
    folder = write_tables(spark, scratch_dir, sales, products=_products(4))
    steps = rows_by(rankings.product_pareto(spark, folder), "product_id")
    assert [round(steps[f"P{i}"].cum_share, 9) for i in range(1, 5)] == [0.5, 0.7, 0.9, 1.0]
    tied = rows_by(rankings.product_pareto_with_ties(spark, folder), "product_id")
    assert [round(tied[f"P{i}"].cum_share, 9) for i in range(1, 5)] == [0.5, 0.9, 0.9, 1.0]
    ranks = rows_by(measures.sales_by_dimension(spark, folder), "product_id")
    assert [ranks[f"P{i}"].sales_rank for i in range(1, 5)] == [1, 2, 2, 3]


def test_pareto_cutoff_on_exactly_eighty_percent(spark, scratch_dir):
    sales = [sale(f"O{i}", "2022-01-05", qty=1, price=p, product=f"P{i}")
             for i, p in enumerate(["50", "30", "20"], start=1)]
    folder = write_tables(spark, scratch_dir, sales, products=_products(3))
    row = rankings.pareto_cutoff(spark, folder).first()
    assert (row.total_products, row.products_for_80, row.top_ten_share) == (3, 3, 1.0)


def test_moving_averages_rows_and_calendar_days(spark, scratch_dir):
    sales = [sale("O1", "2022-01-01", price="10"), sale("O2", "2022-01-30", price="30"),
             sale("O3", "2022-01-31", price="50")]
    folder = write_tables(spark, scratch_dir, sales)
    cal = rows_by(periods.moving_avg_30_days(spark, folder), "date")
    assert [cal[dt.date(2022, 1, d)].ma30 for d in (1, 30, 31)] == [10.0, 20.0, 40.0]
    assert all(r.ma30 is None for r in periods.moving_avg_30_rows(spark, folder).collect())


def test_three_month_means_monthly_and_daily(spark, scratch_dir):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    sales = [sale(f"O{i}", d.isoformat(), price="10") for i, d in enumerate(days)]
    folder = write_tables(spark, scratch_dir, sales)
    monthly = rows_by(periods.moving_avg_3_months(spark, folder), "month_start")
    assert monthly[dt.date(2021, 3, 1)].ma3 == pytest.approx(300.0)
    daily = rows_by(periods.moving_daily_avg_3_months(spark, folder), "month_start")
    assert daily[dt.date(2021, 3, 1)].daily_avg_3m == pytest.approx(10.0)


def test_partial_year_and_leap_day_comparisons(spark, scratch_dir):
    start = dt.date(2020, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range((dt.date(2021, 12, 31) - start).days + 1)]
    folder = write_tables(spark, scratch_dir, [sale(f"O{i}", d.isoformat(), price="1") for i, d in enumerate(days)])
    ytd = rows_by(periods.ytd_vs_prior_ytd(spark, folder), "date")
    end_feb = ytd[dt.date(2021, 2, 28)]
    assert (end_feb.ytd_sales, end_feb.prior_ytd_sales) == (D("59"), D("60"))
    months = {(r.year, r.month): r for r in periods.prior_year_monthly_sales(spark, folder).collect()}
    assert (months[(2021, 2)].current_sales, months[(2021, 2)].prior_sales) == (D("28"), D("29"))

    partial = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(439)]
    folder2 = write_tables(spark, scratch_dir + "/p", [sale(f"O{i}", d.isoformat(), price="1")
                                                       for i, d in enumerate(partial)])
    assert partial[-1] == dt.date(2023, 3, 15)
    months = {(r.year, r.month): r for r in periods.prior_year_monthly_sales(spark, folder2).collect()}
    assert (months[(2023, 3)].current_sales, months[(2023, 3)].prior_sales) == (D("15"), D("15"))
    ytd2 = rows_by(periods.ytd_vs_prior_ytd(spark, folder2), "date")
    assert (ytd2[dt.date(2023, 3, 15)].ytd_sales, ytd2[dt.date(2023, 3, 15)].prior_ytd_sales) == (D("74"), D("74"))


def test_customers_sharing_a_name_stay_apart(spark, scratch_dir):
    customers = [{"customer_id": "C1", "customer_name": "Ann"}, {"customer_id": "C2", "customer_name": "Ann"},
                 {"customer_id": "C2", "customer_name": "Ann"}, {"customer_id": "C3", "customer_name": None}]
    sales = [sale("O1", "2022-01-05", customer="C1"), sale("O2", "2022-01-05", customer="C2")]
    folder = write_tables(spark, scratch_dir, sales, customers=customers)
    row = quality.customer_name_collisions(spark, folder).first()
    assert (row.customer_ids, row.distinct_names, row.ids_sharing_name, row.null_names) == (3, 1, 2, 1)
    tops = [r for r in rankings.top_customers(spark, folder).collect() if r.metric == "sales"]
    assert sorted(r.customer_label for r in tops) == ["Ann (C1)", "Ann (C2)"]


def test_per_capita_counts_every_resident_of_the_county(spark, scratch_dir):
    locations = [{"location_id": "L1", "city": "A", "county": "K", "population": 1000, "households": 10},
                 {"location_id": "L2", "city": "B", "county": "K", "population": 1000, "households": 10}]
    sales = [sale("O1", "2022-01-05", price="50", location="L1"), sale("O2", "2022-01-05", price="50", location="L1")]
    folder = write_tables(spark, scratch_dir, sales, locations=locations)
    row = measures.sales_per_capita_by_county(spark, folder).first()
    assert (row.population, row.sales_per_1k, row.sales_per_household) == (2000, 50.0, 5.0)


@pytest.mark.parametrize("amounts,spikes", [(["10", "10", "40"], 0), (["10", "10", "41"], 1)])
def test_spike_threshold_is_strict(spark, scratch_dir, amounts, spikes):
    sales = [sale(f"O{i}", f"2022-01-0{i + 1}", price=p) for i, p in enumerate(amounts)]
    folder = write_tables(spark, scratch_dir, sales)
    assert sum(r.is_spike for r in periods.spike_days(spark, folder).collect()) == spikes


def test_population_tiers_and_screen(spark, scratch_dir):
    pops = [149999, 150000, 499999, 500000]
    locations = [{"location_id": f"L{i}", "city": f"T{i}", "county": "K", "population": p}
                 for i, p in enumerate(pops)]
    sales = [sale(f"O{i}", "2022-01-05", location=f"L{i}") for i in range(4)]
    folder = write_tables(spark, scratch_dir, sales, locations=locations)
    tiers = {r.population: r.population_tier for r in model.dim_location_build(spark, folder).collect()}
    assert tiers == {149999: "Small (<150K)", 150000: "Mid (150-500K)", 499999: "Mid (150-500K)",
                     500000: "Large (500K+)"}
    assert rankings.underpenetrated_cities(spark, folder).count() == 0


def test_product_slice_shrinks_actuals_but_not_budget(spark, scratch_dir):
    products = _products(2)
    sales = [sale("O1", "2022-01-05", price="10", product="P1"), sale("O2", "2022-01-06", price="30", product="P2"),
             sale("O3", "2023-01-06", price="1", product="P2")]
    folder = write_tables(spark, scratch_dir, sales, products=products)
    assert measures.slice_kpis(spark, folder, product_ids=["P1"]).first().total_sales == D("10")
    county = {(r.year, r.month): r for r in budget.budget_measures_by_county_month(spark, folder).collect()}
    assert county[(2022, 1)].budget == pytest.approx(1200 * 0.083333)


def test_margin_bands_on_exact_thresholds(spark, scratch_dir):
    products = [{"product_id": f"P{i}", "product_name": f"Gear {i}", "cost": D(c), "current_price": D("100")}
                for i, c in enumerate(["60", "75", "76", "100"], start=1)]
    sales = [sale(f"O{i}", "2022-01-05", product=f"P{i}") for i in range(1, 5)]
    folder = write_tables(spark, scratch_dir, sales, products=products)
    bands = {r.product_id: (r.band, r.colour) for r in rankings.product_margin_bands(spark, folder).collect()}
    assert bands == {"P1": ("good", "#1D9A8A"), "P2": ("caution", "#F2A541"), "P3": ("bad", "#E4572E"),
                     "P4": ("bad", "#E4572E")}


def test_sheet_columns_must_match(spark, scratch_dir):
    from starledger.operators.clean import SchemaMismatchError, require_same_columns

    a = spark.createDataFrame([("1", "x")], "order_id string, product_id string")
    b = spark.createDataFrame([("x", "1")], "product_id string, order_id string")
    with pytest.raises(SchemaMismatchError):
        require_same_columns([a, b])


def test_fact_build_checks_columns_and_not_values(spark, scratch_dir):
    from starledger.operators.clean import SchemaMismatchError

    sales = [sale("O1", "2022-01-05"), sale("O2", "2023-01-05", price=None)]
    folder = write_tables(spark, scratch_dir, sales)
    assert [r.order_id for r in model.sales_fact_build(spark, folder).collect()] == ["O1"]
    with pytest.raises(SchemaMismatchError):
        model.build_fact(spark, spark.read.parquet(f"{folder}/sales_orders.parquet").drop("price"))


def test_numbers_and_spaces_of_workbook_cells(spark):
    from starledger.sources.workbook import typed_rows

    header = ["Order ID", "Product ID", "Location ID", "Sales Person ID", "Customer ID", "Order Date", "Quantity", "Price"]
    rows = [("a", "2022 Sales", 1, header)] + [
        ("a", "2022 Sales", i, ["\tO1 ", "P", "L", "S", "C", "2022-01-05", quantity, price])
        for i, (quantity, price) in enumerate([("\t3", "620.12345"), ("3.0", ".5"), ("9" * 30, "1"), ("1", "1.2.3")], 2)]
    found = typed_rows(spark.createDataFrame(rows, "source_file string, sheet string, row_no long, cells array<string>"))
    assert [(r.order_id, r.quantity, r.price, r.is_valid) for r in found.orderBy("row_no").collect()] == [
        ("O1", 3, D("620.1235"), True), ("O1", 3, D("0.5000"), True), ("O1", None, D("1.0000"), False), ("O1", 1, None, False)]


def test_sales_equal_to_an_awkward_budget_meet_it(spark):
    from starledger.operators import budget as operators

    annual = spark.createDataFrame([("L1", D("90933.94"))], "location_id string, annual_budget decimal(19,4)")
    season = spark.sql("SELECT id + 1 AS month_number, CAST(IF(id < 11, 0.083333, 0.083337) AS decimal(9,6)) AS allocation FROM range(12)")
    season = season.unionAll(spark.sql("SELECT 13L, CAST(NULL AS decimal(9,6))"))
    calendar = spark.sql("SELECT explode(sequence(date'2022-01-01', date'2022-12-31')) AS date")
    months = operators.fact_budget_monthly(annual, season, calendar, exact=True)
    actual = spark.sql("SELECT 'L1' AS location_id, 2022 AS year, 1 AS month, CAST(90933.94 AS decimal(38,4)) AS actual")
    compared = months.join(actual, ["location_id", "year", "month"], "left")
    row = operators.by_location(compared, spark.sql("SELECT 'L1' AS location_id, 'A' AS city")).first()
    assert (row.status, row.achievement) == ("Met / Exceeded", 1.0)


def test_labels_of_nothing_are_null(spark):
    from pyspark.sql import functions as F

    from starledger.functions.numbers import money_label, percent_label

    nothing = F.lit(None).cast("double")
    assert tuple(spark.range(1).select(percent_label(nothing, 1), money_label(nothing)).first()) == (None, None)


def test_redundant_columns_on_tiny_masters(spark, scratch_dir):
    products = [{"product_id": "P1", "product_name": "Gear 1", "cost": D("5"), "current_price": D("9"),
                 "original_sale_price": D("9"), "discount": D("0"), "taxes": None}]
    locations = [{"location_id": "L1", "city": "A", "county": "A", "population": 5, "households": 5},
                 {"location_id": "L2", "city": "B", "county": "B", "population": 7, "households": 7}]
    folder = write_tables(spark, scratch_dir, [sale("O1", "2022-01-05")], products=products, locations=locations)
    found = {(r.table_name, r.column_a, r.column_b, r.kind) for r in quality.redundant_columns(spark, folder).collect()}
    assert {("products", c, None, "constant") for c in ["product_id", "product_name", "cost", "current_price",
                                                         "original_sale_price", "discount", "taxes"]} <= found
    assert ("products", "current_price", "original_sale_price", "equal") in found
    assert ("locations", "city", "county", "equal") in found
    assert ("locations", "population", "households", "equal") in found
    assert ("locations", "state_code", "state", "equal") in found
    assert not any(t == "locations" and k == "constant" and c == "city" for t, c, _, k in found)
