"""Slices, the cube of slicers and the monthly report page on small tables,
against figures added up row by row."""

from __future__ import annotations

from decimal import Decimal

import pytest
from starledger.plans.common import tables
from tests.tables import sale, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    places = [{"location_id": "L1", "city": "Town", "county": "A"}, {"location_id": "L2", "city": "Port", "county": None}]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("tables")),
        [sale("O1", "2022-02-28", 2), sale("O2", "2023-02-11", 1, customer="C2"), sale("O2", "2023-02-11", 1, customer="C2"),
         sale("O3", "2023-02-20", 3, location="L2"), sale("O4", "2024-02-10", 1, product="P2"), sale("O5", "2024-02-10", 5, location="L9"),
         sale("O6", "2023-02-01", 4, "25"), sale("O7", "2023-12-31", -1), sale("O8", "2024-01-01", None)],
        locations=places, customers=[{"customer_id": c, "customer_name": "Ann"} for c in ("C1", "C1", "C2")],
        products=[{"product_id": "P1", "cost": Decimal(60)}, {"product_id": "P2", "cost": None}])


def test_labels_in_millions_round_half_to_even(spark):
    from starledger.functions.numbers import millions_label

    values = ["1225000", "1235000", "-15000.0001", "0", "999999999999999999999995000"]
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(values)] + [(9, None)], "i int, v decimal(38,4)")
    labels = [r[0] for r in df.orderBy("i").select(millions_label("v")).collect()]
    assert labels == ["$1.22M", "$1.24M", "$-0.02M", "$0.00M", "$1000000000000000000000.00M", None]
