"""Top-k lists, Pareto shares and median screens over aggregated rows.

Top-k is ``orderBy(...).limit(n)``, which Spark runs as a per-task top-k
followed by a merge of at most ``n`` rows per task, so it scales to any
number of members. Positions are numbered on those ``n`` rows only.
Ranks and running sums over all members use ``ordered_prefix``: range
partitions with per-partition offsets, never a window over every member in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.numbers import ratio
from starledger.session import run_dir, written_once

# Parts that each pass of the median divides its range into.
MEDIAN_PARTS = 1000


def _order(value: str, tie_key: str | Sequence[str], descending: bool) -> list[Column]:
    ties = [tie_key] if isinstance(tie_key, str) else list(tie_key)
    first = F.col(value).desc() if descending else F.col(value).asc()
    return [first, *[F.col(k).asc() for k in ties]]


def top_n(df: DataFrame, value: str, n: int, tie_key: str | Sequence[str],
          descending: bool = True, position: str = "position") -> DataFrame:
    """The ``n`` rows with the highest (or lowest) ``value``, ties broken by
    ``tie_key`` ascending, numbered 1..n in ``position``."""
    order = _order(value, tie_key, descending)
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_by_metrics(df: DataFrame, key: str, metrics: dict[str, int], attributes: Sequence[str] = (),
                     descending: bool = True) -> DataFrame:
    """One long table of top lists: (metric, position, key, attributes..., value)."""
    parts = []
    for metric, n in metrics.items():
        ranked = top_n(df, metric, n, key, descending=descending)
        parts.append(
            ranked.select(
                F.lit(metric).alias("metric"),
                "position",
                key,
                *attributes,
                F.col(metric).cast("decimal(38,4)").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_prefix(df: DataFrame, order: Sequence[Column], value: str, partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based place in ``order``) and ``_cum`` (running sum of
    ``value`` up to and including the row), for an order without ties.

    Distributed: rows are range-partitioned by ``order`` (a large group of
    equal values is split across partitions by the later order columns),
    numbered and summed within each partition, and shifted by the counts and
    sums of the partitions before it. The offsets table has one row per
    partition, so its broadcast is bounded by the partition count.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once: both uses below must see the same partitions, and a range
    # partitioning computed twice need not cut at the same places.
    path = run_dir(df.sparkSession, "ordered")
    df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    stats = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pn"), F.sum(value).alias("_ps"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_pid",
        F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_ps").over(before).alias("_off_s"),
    )
    local = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.withColumn("_i", F.row_number().over(local)).withColumn(
        "_c", F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn("_pos", (F.col("_off_n") + F.col("_i")).cast("int"))
        .withColumn("_cum", F.when(F.col("_off_s").isNull(), F.col("_c")).otherwise(F.col("_off_s") + F.col("_c")))
        .drop("_pid", "_i", "_c", "_off_n", "_off_s")
    )


def dense_rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Dense rank by ``value`` descending (ties share a rank, no gaps; nulls
    rank last), computed over the distinct values with ``ordered_prefix`` so
    no single task orders all members."""
    distinct = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct().withColumn(
        "_one", F.lit(1)
    )
    ranks = ordered_prefix(distinct, [F.col("_v").desc()], "_one").select("_v", F.col("_pos").alias("_r"))
    count = ranks.agg(F.count(F.lit(1)).alias("_nv"))
    joined = df.join(ranks, df[value] == ranks["_v"], "left").crossJoin(F.broadcast(count))
    rank = F.when(F.col(value).isNull(), F.col("_nv") + 1).otherwise(F.col("_r")).cast("int")
    return joined.withColumn(name, rank).drop("_v", "_r", "_nv")


def dense_rank_within(df: DataFrame, groups: Sequence[str], value: str, name: str, tie_key: str) -> DataFrame:
    """Dense rank by ``value`` descending within each of ``groups`` (columns
    without nulls), for groups of any size.

    Rows are range-partitioned by group, value and ``tie_key``, so a large
    group or a value that many rows share is spread over partitions. Each
    partition ranks its own rows; a group's rank continues from the distinct
    values of the partitions before, less one wherever a partition starts with
    the value that the one before it ended with. Only one row per partition
    and group takes part in that step.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, as a range partitioning computed twice need not cut at the same places.
    ranged = written_once(
        df.repartitionByRange(n, *groups, F.col(value).desc(), tie_key).withColumn("_pid", F.spark_partition_id()), "ranked")
    ranked = ranged.withColumn("_local", F.dense_rank().over(Window.partitionBy("_pid", *groups).orderBy(F.col(value).desc())))
    order = Window.partitionBy(*groups).orderBy("_pid")
    parts = ranked.groupBy("_pid", *groups).agg(F.max("_local").alias("_values"), F.max(value).alias("_top"), F.min(value).alias("_low"))
    parts = parts.withColumn("_new", F.col("_values") - F.coalesce(F.col("_top") == F.lag("_low").over(order), F.lit(False)).cast("int"))
    parts = parts.select("_pid", *groups, (F.sum("_new").over(order) - F.col("_values")).alias("_before"))
    return ranked.join(parts, ["_pid", *groups]).withColumn(name, (F.col("_before") + F.col("_local")).cast("int")).drop(
        "_pid", "_local", "_before")


def running_share(df: DataFrame, value: str, key: str) -> DataFrame:
    """Pareto steps: position by value descending (ties by key) and the
    cumulative share of the total, one step per row, distributed with
    ``ordered_prefix``; sums stay decimal so the last step is exactly 1."""
    steps = ordered_prefix(df, [F.col(value).desc(), F.col(key).asc()], value)
    total = df.agg(F.sum(value).alias("_total"))
    return (
        steps.withColumnRenamed("_pos", "position")
        .withColumnRenamed("_cum", "cum_value")
        .crossJoin(F.broadcast(total))
        .withColumn("cum_share", ratio("cum_value", "_total"))
    )


def share_at_least(df: DataFrame, value: str) -> DataFrame:
    """Share of the total held by all rows whose value is at least this row's.

    Rows are first reduced to one per distinct value (its row count and sum),
    so tied rows share one value and a large tie group is a single row; the
    running sum over distinct values descending is ``ordered_prefix``.
    """
    per_value = df.groupBy(F.col(value).alias("_v")).agg(F.sum(value).alias("_vs"))
    cum = ordered_prefix(per_value.where(F.col("_v").isNotNull()), [F.col("_v").desc()], "_vs").select(
        "_v", F.col("_cum").alias("_at_least")
    )
    total = df.agg(F.sum(value).alias("_total"))
    return (
        df.join(cum, df[value] == cum["_v"], "left")
        .crossJoin(F.broadcast(total))
        .withColumn("cum_share", ratio("_at_least", "_total"))
        .drop("_v", "_at_least", "_total")
    )


def exact_median(df: DataFrame, value: str) -> Decimal | float | None:
    """The exact median of ``value`` (the mean of the middle two for an even
    count), in its own type; null and NaN are left out, None if nothing is left.

    Found by counting instead of sorting: each pass divides the range that
    holds the median into equal parts and keeps the part with the middle row,
    shrunk to its own smallest and largest value. A pass sends one row per
    part to the driver, and about five passes separate any two amounts of
    money, whatever the number of rows. ``df`` should be a written table, as
    every pass reads it.
    """
    v = F.col("v")
    rows = df.select(F.col(value).alias("v")).where(v.isNotNull() & ~F.isnan(v.cast("double")))
    low, high, count = rows.agg(F.min(v), F.max(v), F.count(v)).first()
    before, first, second = 0, (count - 1) // 2, count // 2
    while count and low != high:
        share = (v - F.lit(low)).cast("double") / F.lit(float(high - low))
        part = F.least(F.floor(share * MEDIAN_PARTS), F.lit(MEDIAN_PARTS - 1))
        parts = rows.where(v.between(low, high)).groupBy(part.alias("part")).agg(
            F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high")).orderBy("part").collect()
        at = 0
        while before + parts[at].n <= first:
            before += parts[at].n
            at += 1
        low, high = parts[at].low, parts[at].high
        if second >= before + parts[at].n:
            with localcontext(prec=60):
                return (high + parts[at + 1].low) / 2
    return low


def nth_largest_threshold(df: DataFrame, value: str, n: int) -> DataFrame:
    """One row: the n-th largest value (counting repeats), or the smallest
    value when there are fewer than n rows."""
    head = df.select(value).orderBy(F.col(value).desc()).limit(n)
    return head.agg(F.min(value).alias("_threshold"))
