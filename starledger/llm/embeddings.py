"""Links between embeddings whose cosine reaches a threshold.

Vectors are rotated to their principal axes, so that the leading numbers carry
most of a product. Two tiles are compared on the leading axes first; what the
remaining axes can still add is bounded by the norms of the two suffixes, and
pairs whose cosine cannot reach the threshold any more are given up there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.common import map_slices, read_table, stored
from starledger.llm.components import connected_components

COSINE = 0.9
TILE = 2048
# At most so many centres divide the vectors into cells, and so many sampled vectors are tried for them.
CENTRES, SAMPLE = 128, 4096
# Slack of the bounds, far above rounding errors of double precision.
EPSILON = 1e-9


def usable(vector: Column) -> Column:
    """Whether every component is a finite number and one is not zero."""
    return F.coalesce(
        (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


@dataclass
class Space:
    """Principal axes (columns, leading first) and the centres of cells."""

    axes: np.ndarray
    centres: np.ndarray


def fit_space(vectors: DataFrame, vector: str, size: int, count: int) -> Space:
    """Axes from the product sums of all vectors; centres from a sample of
    bounded size, each the sampled vector farthest from those before it. There
    are about as many centres as the ``count`` of vectors fills tiles."""

    def products(batch: pa.RecordBatch):
        rows = unit_rows(batch.column(0))
        yield {"at": np.arange(size * size), "sum": (rows.T @ rows).ravel()}

    total = map_slices(vectors.select(vector), products, "at int, sum double").groupBy("at").agg(F.sum("sum")).collect()
    matrix = np.zeros(size * size)
    for at, value in total:
        matrix[at] = value
    axes = np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1]
    sample = vectors.select(vector).orderBy(F.xxhash64(vector)).limit(SAMPLE).toArrow()
    rows = unit_rows(sample.column(0).combine_chunks()) @ axes
    nearest, chosen = rows @ rows[0], [0]
    while len(chosen) < min(CENTRES, len(rows), 1 + count // TILE) and nearest.min() < COSINE:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return Space(axes, rows[chosen])


def linked(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (rotated, of length 1) with a cosine of
    ``least`` or more, by growing numbers of leading axes."""
    size = a.shape[1]
    done = min(size, 16)
    rest_a = np.sqrt((a[:, done:] ** 2).sum(1))
    rest_b = np.sqrt((b[:, done:] ** 2).sum(1))
    i, j = np.nonzero(a[:, :done] @ b[:, :done].T + np.outer(rest_a, rest_b) >= least - EPSILON)
    found = []
    for part in range(0, len(i), 1 << 18):
        p, q, at = i[part : part + (1 << 18)], j[part : part + (1 << 18)], done
        product = np.einsum("ij,ij->i", a[p, :at], b[q, :at])
        while at < size:
            stop = min(size, 2 * at)
            product = product + np.einsum("ij,ij->i", a[p, at:stop], b[q, at:stop])
            at = stop
            rest = np.sqrt((a[:, at:] ** 2).sum(1))[p] * np.sqrt((b[:, at:] ** 2).sum(1))[q]
            near = product + rest >= least - (EPSILON if at < size else 0)
            p, q, product = p[near], q[near], product[near]
        found.append((p, q))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (i, j)


def lowest_linked(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The lowest row reachable from each of ``count`` rows by the given links."""
    label = np.arange(count)
    while True:
        low = label.copy()
        np.minimum.at(low, i, label[j])
        np.minimum.at(low, j, label[i])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def tiles(vectors: DataFrame, space: Space, vector: str, least: float) -> tuple[DataFrame, DataFrame]:
    """Rows packed by tile, and pairs of cells near enough to hold links.

    A vector belongs to the cell of its nearest centre. Cells with many
    vectors are spread over several tiles, by hashed id.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(space)

    def place(batch: pa.RecordBatch):
        rows = unit_rows(batch.column("vector")) @ shared.value.axes
        product = rows @ shared.value.centres.T
        cell = product.argmax(1)
        away = np.arccos(np.clip(product[np.arange(len(rows)), cell], -1, 1))
        yield {"id": batch.column("id"), "copies": batch.column("copies"), "cell": cell, "away": away,
               "row": [r.tobytes() for r in rows]}

    kind = vectors.schema["id"].dataType.simpleString()
    placed = stored(map_slices(vectors.select("id", "copies", F.col(vector).alias("vector")), place,
                               f"id {kind}, copies bigint, cell int, away double, row binary"), "placed")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius"))
    rows = cells.collect()  # at most one row per centre
    angles = np.arccos(np.clip(space.centres @ space.centres.T, -1, 1))
    reach = np.arccos(least) + 1e-6
    near = [(x.cell, y.cell) for x in rows for y in rows
            if x.cell <= y.cell and angles[x.cell, y.cell] - x.radius - y.radius <= reach]
    pairs = vectors.sparkSession.createDataFrame(near, "cell int, other int")
    parts = F.ceil(F.col("n") / (TILE * 3 // 4))
    tile = placed.join(F.broadcast(cells.select("cell", "n")), "cell").withColumn(
        "tile", F.pmod(F.xxhash64("id"), parts))
    packed = tile.groupBy("cell", "tile").agg(F.collect_list(F.struct("id", "copies", "row")).alias("rows"))
    return packed.select("cell", "tile", F.col("rows.id").alias("ids"), F.col("rows.copies").alias("copies"),
                         F.col("rows.row").alias("vectors")), pairs


def compare(packed: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Links within and between tiles, added up per vector: how many vectors
    it is linked with, and the lowest vector it reaches within the pair."""
    left = packed.select(*[F.col(c).alias(f"{c}_a") for c in packed.columns])
    right = packed.select(*[F.col(c).alias(f"{c}_b") for c in packed.columns])
    both = left.join(F.broadcast(pairs), left.cell_a == pairs.cell).join(right, F.col("other") == right.cell_b)
    both = both.where((F.col("cell_a") < F.col("cell_b")) | (F.col("tile_a") <= F.col("tile_b")))
    both = both.withColumn("same", (F.col("cell_a") == F.col("cell_b")) & (F.col("tile_a") == F.col("tile_b")))

    def work(batch: pa.RecordBatch):
        for row in batch.to_pylist():
            a, b = (np.frombuffer(b"".join(row[k])).reshape(len(row[k]), -1) for k in ("vectors_a", "vectors_b"))
            i, j = linked(a, b, least)
            copies_a, copies_b = np.array(row["copies_a"]), np.array(row["copies_b"])
            if row["same"]:
                i, j = i[i != j], j[i != j]
                ids, n = row["ids_a"], np.bincount(i, copies_a[j], len(a))
            else:
                ids = row["ids_a"] + row["ids_b"]
                n = np.concatenate([np.bincount(i, copies_b[j], len(a)), np.bincount(j, copies_a[i], len(b))])
                j = j + len(a)
            order = np.argsort(np.array(ids), kind="stable")
            rank = np.empty(len(ids), np.int64)
            rank[order] = np.arange(len(ids))
            low = order[lowest_linked(len(ids), rank[i], rank[j])][rank]
            kept = np.flatnonzero(n)
            yield {"id": [ids[k] for k in kept], "n": n[kept].astype(np.int64), "low": [ids[low[k]] for k in kept]}

    kind = packed.schema["ids"].dataType.elementType.simpleString()
    return map_slices(both.select("ids_a", "copies_a", "vectors_a", "ids_b", "copies_b", "vectors_b", "same"), work,
                      f"id {kind}, n bigint, low {kind}")


def link_embeddings(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    least: float = COSINE) -> DataFrame:
    """One row per vector: ``n_links``, the number of other vectors with a
    cosine of ``least`` or more, and ``component_id``, the smallest key
    reachable by links.

    Null and zero vectors, and vectors with null or non-finite components,
    link with nothing. Vectors of different lengths never link. Equal vectors
    are compared once, with their number. Keys are taken to be unique; other
    columns are not read.
    """
    good = embeddings.where(usable(F.col(vector)))
    classes = stored(good.groupBy(vector).agg(F.min(key).alias("id"), F.count("*").alias("copies")), "vectors")
    found = []
    for size, count in sorted(classes.groupBy(F.size(vector)).count().collect()):
        own = classes.where(F.size(vector) == size)
        found.append(compare(*tiles(own, fit_space(own, vector, size, count), vector, least), least))
    kind = embeddings.schema[key].dataType.simpleString()
    links = embeddings.sparkSession.createDataFrame([], f"id {kind}, n bigint, low {kind}")
    for part in found:
        links = links.unionAll(part)
    links = stored(links, "vector_links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    per_class = classes.join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(
        components.withColumnRenamed("node", "id"), "id", "left").select(
        vector, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked_rows = good.select(key, vector).join(per_class, vector).select(key, "n_links", "component_id")
    others = embeddings.where(~usable(F.col(vector))).select(
        key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    return linked_rows.unionAll(others)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every row of ``embeddings``, and whether it is
    kept as the one that stands for its component."""
    return link_embeddings(read_table(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
