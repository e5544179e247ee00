"""Stored summaries of who was active where and when.

A summary is a distinct-count sketch per location and day. Sketches merge, so
the number of distinct customers of any area and period comes from a table of
at most one row per location and day, without reading sales again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a relative standard error of 0.8 percent, and at most 16 KB a summary. Small ones are far smaller.
SKETCH_SIZE = 14


def daily_summaries(sales: DataFrame, member: str = "customer_id") -> DataFrame:
    """(location_id, county, order_date, customers): the summary of each
    location's day."""
    return sales.groupBy("location_id", "county", "order_date").agg(F.hll_sketch_agg(member, F.lit(SKETCH_SIZE)).alias("customers"))


def merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """One summary per combination of ``keys``."""
    return summaries.groupBy(*keys).agg(F.hll_union_agg("customers").alias("customers"))


def by_period(summaries: DataFrame, recent_days: Sequence[int]) -> DataFrame:
    """One summary per place and period: years, quarters and months, and the
    last n days up to the latest summary for each n of ``recent_days``."""
    day = F.col("order_date")
    year = F.date_format(day, "yyyy")
    age = F.datediff("_last", day)
    periods = F.array(year, F.concat(year, F.lit("-Q"), F.quarter(day)), F.date_format(day, "yyyy-MM"),
                      *[F.when(age < n, F.lit(f"last {n} days")) for n in recent_days])
    dated = summaries.crossJoin(F.broadcast(summaries.agg(F.max("order_date").alias("_last"))))
    return merged(dated.select("location_id", "county", "customers", F.explode(F.array_compact(periods)).alias("period")),
                  "location_id", "county", "period")


def by_area(periods: DataFrame) -> DataFrame:
    """Distinct members per area and period, for each location, each county (a
    null county is an area of its own) and everywhere. Counties are merged from
    locations, and the whole from counties."""
    counties = merged(periods, "county", "period")
    levels = {"location": periods.withColumn("area", F.col("location_id")), "county": counties.withColumn("area", F.col("county")),
              "all": merged(counties, "period").withColumn("area", F.lit(None).cast("string"))}
    parts = [df.select(F.lit(level).alias("area_level"), "area", "period", F.hll_sketch_estimate("customers").alias("approx_customers"))
             for level, df in levels.items()]
    return parts[0].unionAll(parts[1]).unionAll(parts[2])
