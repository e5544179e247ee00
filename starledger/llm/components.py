"""Connected components of a link table, found by joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Every link with the lowest node linked to its ``u``."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(lowest, "u")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The lowest node reachable from every node that has a link: columns
    ``node`` and ``component``. Nodes without links, and links with a null or
    to the node itself, do not appear.

    Links are moved in turn to the lowest neighbour of their lower and of
    their higher end until every node hangs on its component's lowest one,
    which takes a number of steps logarithmic in the longest chain. Each step
    is written to the shared folder; no node's neighbours are ever gathered.
    """
    current = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = _fingerprint(current)
    while state[0]:
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        higher = _lowest(both).where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct()
        marked = _lowest(higher)
        lower = marked.where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        current = stored(lower.unionAll(marked.select("u", F.col("low").alias("v"))).distinct(), "links")
        before, state = state, _fingerprint(current)
        if state == before:
            break
    linked = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return linked.unionAll(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
