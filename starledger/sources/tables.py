"""Reading the raw input tables of a sales workload from one folder.

Each table is one Parquet dataset named ``<table>.parquet`` inside the folder.
Reads use the declared schemas, so a file whose types drift fails loudly
instead of being re-inferred.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starledger import schemas
from starledger.session import local_path


def files_version(path: str) -> tuple | None:
    """Modification times of the files under a local path; None when the
    path is remote or missing (such reads are not shared)."""
    local = local_path(path)
    if local is None or not os.path.exists(local):
        return None
    if os.path.isfile(local):
        return (os.stat(local).st_mtime_ns,)
    stamps = []
    for root, _dirs, files in os.walk(local):
        stamps.extend((os.path.join(root, f), os.stat(os.path.join(root, f)).st_mtime_ns) for f in files)
    return tuple(sorted(stamps))


def shared_handle(spark: SparkSession, key: tuple, version: tuple | None, build) -> DataFrame:
    """The DataFrame ``build()`` returns, built once per session, key and version.

    A DataFrame is an immutable plan, so jobs over the same files can share
    one. The session object keeps the handles, one per key: the version holds
    the files' modification times, so a rewritten table is read afresh.
    """
    if version is None:
        return build()
    handles = spark.__dict__.setdefault("_starledger_handles", {})
    if key not in handles or handles[key][0] != version:
        handles[key] = (version, build())
    return handles[key][1]


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return shared_handle(
        spark, ("raw", path), files_version(path),
        lambda: spark.read.schema(schemas.RAW_TABLES[name]).parquet(path),
    )


@dataclass(frozen=True)
class SalesTables:
    """Lazy handles on the raw tables of one workload folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def sales_orders(self) -> DataFrame:
        return self.table("sales_orders")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @property
    def salespeople(self) -> DataFrame:
        return self.table("salespeople")

    @property
    def budget_sheet(self) -> DataFrame:
        return self.table("budget_sheet")


def load_tables(spark: SparkSession, folder: str) -> SalesTables:
    return SalesTables(spark, folder)
