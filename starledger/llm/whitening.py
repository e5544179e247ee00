"""Whitening of vectors that repeat: equal vectors are grouped, the covariance
is fitted to the groups with their sizes as weights, each different vector is
whitened once, and the result is joined back to all rows.

Vectors are whole numbers (fixed point), so sums are exact whatever the order
in which tasks add them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.common import map_batches, map_slices, slices, stored
from starledger.llm.exact_duplicates import find_copies

COMPONENTS = 32


def fixed_point(vector: str, scale: int) -> Column:
    """``floor(scale * c)`` of every component; null if the vector or any of
    its components is null or not finite."""
    column = F.col(vector)
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(column, lambda c: F.floor(c.cast("double") * scale)))


def add_up(arrays: DataFrame, dtype: type) -> np.ndarray:
    """The sum of equally long arrays (column ``sum``, packed), added up in
    tasks in two steps; only the sum reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = None
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                total = np.frombuffer(packed, dtype) + (0 if total is None else total)
        if total is not None:
            yield {"sum": [total.tobytes()]}

    for parts in (16, 1):
        arrays = map_batches(arrays.repartition(parts), add, "sum binary")
    return np.frombuffer(arrays.first()[0], dtype)


def rows_of(batch: pa.RecordBatch, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a batch (``vector``, packed) as rows, and their weights."""
    return (np.frombuffer(b"".join(batch.column("vector").to_pylist()), dtype).reshape(batch.num_rows, -1),
            batch.column("weight").to_numpy())


def centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean. Of whole numbers the whole part of the mean goes
    first, without rounding, so that large values that differ little keep all digits."""
    if rows.dtype == np.int64:
        whole = sums // count
        return (rows - whole).astype(np.float64) - (sums - whole * count) / count
    return rows - sums / count


def covariance(vectors: DataFrame, dtype: type) -> tuple[int, np.ndarray, np.ndarray]:
    """Weighted number, sums and covariance of ``vectors`` (``vector``, ``weight``),
    centred before multiplying. Each task adds up one matrix."""

    def per_task(measure, kind: type):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            total = None
            for batch in (part for whole in batches for part in slices(whole)):
                total = measure(*rows_of(batch, dtype)) + (0 if total is None else total)
            if total is not None:
                yield {"sum": [np.ascontiguousarray(total, kind).tobytes()]}

        return add_up(map_batches(vectors.select("vector", "weight"), run, "sum binary"), kind)

    count = int(vectors.agg(F.sum("weight")).first()[0])
    sums = per_task(lambda rows, weight: weight.astype(dtype) @ rows, dtype)

    def products(rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
        near = centred(rows, count, sums)
        return (near * weight[:, None]).T @ near

    return count, sums, per_task(products, np.float64).reshape(len(sums), -1) / count


def deviations(rows: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """Sum over the dimensions of (count * x - sum)^2, null beyond a long."""
    whole = sums // count
    away = count * (rows - whole) - (sums - whole * count)
    fits = (away.astype(np.float64) ** 2).sum(1) < 2.0**63
    return [value if fit else None for value, fit in zip((away * away).sum(1).tolist(), fits.tolist())]


def whiten_groups(groups: DataFrame, components: int) -> DataFrame:
    """Whiten groups of equally long vectors (``group``, ``vector``, ``weight``)."""
    count, sums, spread = covariance(groups, np.int64)
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1], axes[:, ::-1]
    used = min(components, int((values > values[0] * len(values) * np.finfo(float).eps).sum())) if values[0] > 0 else 0
    shared = groups.sparkSession.sparkContext.broadcast(axes[:, :used] / np.sqrt(values[:used]))

    def project(batch: pa.RecordBatch):
        rows, weight = rows_of(batch, np.int64)
        found = centred(rows, count, sums) @ shared.value
        yield {"group": batch.column("group"), "weight": weight, "deviation": deviations(rows, count, sums),
               "vector": [row.tobytes() for row in found], "whitened": found.tolist()}

    white = stored(map_slices(groups, project, "group bigint, weight bigint, deviation bigint, vector binary, whitened array<double>"),
                   "whitened")
    error = float(np.abs(covariance(white, np.float64)[2] - np.eye(used)).max()) if used else 0.0
    explained = F.array(*[F.lit(float(v)) for v in values[:used] / np.trace(spread)]).cast("array<double>")
    return white.select("group", F.lit(count).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"),
                        F.lit(error).alias("identity_error"))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", components: int = COMPONENTS,
           weigh_copies: bool = True) -> DataFrame:
    """Whiten the whole-number ``vector`` of every row.

    One row per vector and component (numbered from 1 by falling variance):
    ``n``, the weighted number of vectors that the covariance is fitted to;
    ``deviation``, n^2 times the squared distance from the mean, exact, null
    beyond a long; ``whitened``; ``explained``, the component's share of the
    variance; and ``identity_error``, the largest difference between the
    covariance of the whitened vectors and the identity.

    ``weigh_copies`` counts equal vectors as often as they occur, otherwise
    once. Rows whose vector is null or empty, or holds a null, are left out.
    Components without variance have no rows, so one vector alone has none.
    Vectors of different lengths are whitened apart. Repeated rows stay
    repeated; other columns are not read.
    """
    good = vectors.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull()))

    def pack(batch: pa.RecordBatch):
        flat = batch.column(1).flatten().to_numpy().astype(np.int64)
        ends = np.cumsum(batch.column(1).value_lengths().to_numpy())
        yield {"key": batch.column(0), "content": [row.tobytes() for row in np.split(flat, ends[:-1])]}

    kind = vectors.schema[key].dataType.simpleString()
    packed = map_slices(good.select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>")), pack, f"key {kind}, content binary")
    members, found = find_copies(packed, lambda content: content, "binary")
    found = stored(found, "vector_groups")
    groups = found.where("described IS NOT NULL").select(
        F.col("first_row").alias("group"), F.col("described").alias("vector"),
        (F.col("copies") if weigh_copies else F.lit(1)).cast("bigint").alias("weight"))
    names = ("n", "deviation", "whitened", "explained", "identity_error")
    white = groups.sparkSession.createDataFrame(
        [], "group bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double")
    for size, in sorted(groups.select(F.octet_length("vector")).distinct().collect()):
        white = white.unionAll(whiten_groups(groups.where(F.octet_length("vector") == size), components))
    per_lead = found.join(white, F.col("first_row") == F.col("group")).select("lead", *names)
    each = members.join(per_lead, "lead").select("key", "n", "deviation", "identity_error", "explained", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(F.col("key").alias(key), (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "whitened",
                       F.get("explained", "at").alias("explained"), "identity_error")
