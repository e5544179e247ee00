"""Building small raw tables by hand for edge-case tests.

Rows are given as dicts with only the columns a test cares about; every
other column of the declared schema is filled with a neutral value.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from starledger import schemas

D = Decimal


def sale(order_id: str, day: str, qty: int = 1, price: str = "100", *, product="P1", location="L1",
         salesperson="S1", customer="C1", row_no: int = 2, sheet: str | None = None, source_file: str = "book.xlsx",
         loaded_at: str | None = None) -> dict:
    d = dt.date.fromisoformat(day)
    return {
        "order_id": order_id,
        "product_id": product,
        "location_id": location,
        "salesperson_id": salesperson,
        "customer_id": customer,
        "order_date": d,
        "quantity": qty,
        "price": None if price is None else D(price),
        "source_file": source_file,
        "sheet": sheet or f"{d.year} Sales",
        "row_no": row_no,
        "loaded_at": dt.datetime.fromisoformat(loaded_at) if loaded_at else dt.datetime(d.year, d.month, d.day, 12),
    }


DEFAULTS = {
    "products": [{"product_id": "P1", "product_name": "Gear 1", "cost": D("60"), "current_price": D("100")}],
    "locations": [{"location_id": "L1", "city": "Town", "county": "County A", "state_code": "AA", "state": "State",
                   "latitude": 1.0, "longitude": 2.0, "population": 1000, "households": 400, "median_income": 50000}],
    "customers": [{"customer_id": "C1", "customer_name": "Ann"}],
    "salespeople": [{"salesperson_id": "S1", "salesperson_name": "Sam"}],
    # Two blocks side by side: the annual budget of L1 (other ids in the
    # block are unknown locations) and the twelve monthly weights.
    "budget_sheet": [{"location_id": "L1" if i == 0 else f"LB{i}", "name": "Town", "revenue": D("1200"),
                      "month": m, "month_number": i + 1,
                      "monthly_allocation": D("0.083333") if i < 11 else D("0.083337")}
                     for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct",
                                            "Nov", "Dec"])],
    "sheet_rows": [],
}


def write_tables(spark: SparkSession, folder: str, sales: list[dict], **tables: list[dict]) -> str:
    """Write a folder of raw tables: ``sales`` plus any given master tables
    (others take the defaults above)."""
    content = {"sales_orders": sales, **{k: v for k, v in DEFAULTS.items()}, **tables}
    for name, rows in content.items():
        schema = schemas.RAW_TABLES[name]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
