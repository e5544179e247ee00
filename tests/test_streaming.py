"""Streaming jobs count each order once by its first complete row, give the
same result for any split into micro-batches, and resume after a stop
without losing or double counting rows (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

from starledger import schemas
from tests.tables import sale

D = Decimal


def _arrivals(spark, folder, batches):
    """Write each batch of sales rows as its own arrival file, in order."""
    for i, rows in enumerate(batches):
        full = [tuple(r.get(f.name) for f in schemas.SALES_ORDERS.fields) for r in rows]
        (spark.createDataFrame(full, schemas.SALES_ORDERS).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/staging/{i}"))
        part = [p for p in os.listdir(f"{folder}/staging/{i}") if p.endswith(".parquet")][0]
        os.makedirs(f"{folder}/arrivals", exist_ok=True)
        shutil.copy(f"{folder}/staging/{i}/{part}", f"{folder}/arrivals/batch-{i:03d}.parquet")
        stamp = 1_700_000_000 + i * 10
        os.utime(f"{folder}/arrivals/batch-{i:03d}.parquet", (stamp, stamp))
    return f"{folder}/arrivals"


ROWS = [
    sale("O1", "2022-01-05", qty=2, price="10", loaded_at="2022-01-05T10:00:00", row_no=2),
    sale("O2", "2022-01-05", qty=1, price="7", loaded_at="2022-01-05T11:00:00", row_no=3),
    sale("O1", "2022-01-05", qty=9, price="10", loaded_at="2022-01-06T10:00:00", row_no=9),
    sale("O3", "2022-01-06", qty=1, price="5", loaded_at="2022-01-07T10:00:00", row_no=4),
    sale("O4", "2022-01-06", qty=None, price="5", loaded_at="2022-01-07T11:00:00", row_no=5),
    sale("O2", "2022-01-08", qty=4, price="7", loaded_at="2022-03-01T10:00:00", row_no=6),
]

EXPECTED_DAILY = {dt.date(2022, 1, 5): (D("27"), 2, 3), dt.date(2022, 1, 6): (D("5"), 1, 1)}


def _daily(df):
    return {r.order_date: (r.sales, r.orders, r.quantity) for r in df.collect()}


def test_a_batch_opens_only_the_snapshot_before_it(spark, scratch_dir):
    """The tenth batch reads as much as the second, and a new start finds the latest."""
    from starledger.streaming.orders import Snapshots

    table = Snapshots(spark, f"{scratch_dir}/snapshots", "n long")
    for batch in range(10):
        before = table.before(batch)
        assert len(before.inputFiles()) <= 1 and [r.n for r in before.collect()] == ([batch - 1] if batch else [])
        table.write(batch, spark.createDataFrame([(batch,)], "n long").coalesce(1))
    table.write(9, spark.createDataFrame([(90,)], "n long"))  # a batch that is repeated
    assert [r.n for r in table.before(9).collect()] == [8]
    assert [r.n for r in Snapshots(spark, table.root, "n long").latest().collect()] == [90]
