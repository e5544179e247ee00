"""Members of the four dimensions (products, locations, salespeople and
customers) in one long table, so that one pass over the sales serves them all."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.sources.tables import SalesTables

DIMENSIONS = {"product": "product_id", "location": "location_id", "salesperson": "salesperson_id", "customer": "customer_id"}


def per_member(sales: DataFrame, dimensions: Iterable[str] = tuple(DIMENSIONS)) -> DataFrame:
    """Every line once per dimension, with ``dimension`` and ``member_id``.

    Meant to be grouped at once by these two: the lines are then repeated
    within a task only, and at most one row per member leaves it.
    """
    ids = [F.struct(F.lit(d).alias("dimension"), F.col(DIMENSIONS[d]).alias("member_id")) for d in dimensions]
    return sales.select("*", F.inline(F.array(*ids)))


def master_members(tables: SalesTables) -> DataFrame:
    """(dimension, member_id) of every master row; repeated customers once."""
    masters = {"product": tables.products, "location": tables.locations, "salesperson": tables.salespeople,
               "customer": tables.customers.select("customer_id").distinct()}
    parts = [df.select(F.lit(d).alias("dimension"), F.col(DIMENSIONS[d]).alias("member_id")) for d, df in masters.items()]
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3])


def spelling(member_id: str | Column) -> Column:
    """The id without white space at its ends and with A-Z in lower case."""
    return F.translate(F.regexp_replace(member_id, r"(?U)^\s+|\s+$", ""), ascii_uppercase, ascii_lowercase)


def likely_members(unknown: DataFrame, masters: DataFrame) -> DataFrame:
    """``unknown`` (dimension, member_id, ...) with ``suggested_id``: the master
    id spelled alike, null when there is none or more than one."""
    index = masters.groupBy("dimension", spelling("member_id").alias("_spelling")).agg(
        F.min("member_id").alias("suggested_id"), F.count("*").alias("_ids")).where("_ids = 1").drop("_ids")
    return unknown.withColumn("_spelling", spelling("member_id")).join(index, ["dimension", "_spelling"], "left").drop("_spelling")
