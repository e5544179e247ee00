"""Hard negatives: rows of another label that score almost as high with an
anchor as one of its positives does.

Scores are exact integers. Vectors are taken in fixed point, and their matrix
products are computed modulo several primes so small that single precision
never rounds; the signed scores follow from the remainders. Anchors go to the
tasks in parts of bounded size, and every task keeps only its best rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.common import map_batches, slices, stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# A negative scores at least this many hundredths of the positive.
LEAST_PERCENT = 80
# Bytes of anchors that tasks get at a time, and anchors that a task compares at a time.
PART_BYTES = 32 << 20
ANCHORS_AT_ONCE = 1024
LOWEST = np.iinfo(np.int64).min


def moduli(size: int, bound: int) -> list[int]:
    """Odd primes whose product exceeds twice ``bound``, the largest for which
    ``size`` products of remainders add up exactly in single precision."""
    most = 2 * int((2**24 / size) ** 0.5)
    sieve = np.ones(most + 1, bool)
    for n in range(2, int(most**0.5) + 1):
        sieve[n * n :: n] = False
    chosen, reach = [], 1
    for prime in (int(p) for p in np.flatnonzero(sieve)[::-1] if p > 2):
        if reach > 2 * bound:
            break
        chosen.append(prime)
        reach *= prime
    if reach <= 2 * bound or bound >= 2**62:
        raise ArithmeticError(f"scores up to {bound} of {size} components do not fit")
    return chosen


def remainder(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainder nearest to zero, in the type of ``values``."""
    low = np.fmod(values, values.dtype.type(prime))
    return low - values.dtype.type(prime) * np.rint(low / values.dtype.type(prime))


def nearest(value: int, prime: int) -> np.float32:
    """The remainder of one whole number nearest to zero."""
    low = value % prime
    return np.float32(low - prime if 2 * low > prime else low)


def split(rows: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Rows of whole numbers as one matrix of remainders per prime."""
    return [remainder(rows, p).astype(np.float32) for p in primes]


def scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, given as remainders.

    The score is built up in mixed radix: each prime adds the digit, nearest
    to zero, that makes the score so far right modulo that prime too.
    """
    total, reach, digits = np.zeros((len(a[0]), len(b[0])), np.int64), 1, []
    for left, right, prime in zip(a, b, primes):
        rest = remainder(left @ right.T, prime)
        for digit, weight in digits:
            rest -= remainder(digit * nearest(weight, prime), prime)
        digit = remainder(remainder(rest, prime) * nearest(pow(reach, -1, prime), prime), prime)
        digits.append((digit, reach))
        total += digit.astype(np.int64) * reach
        reach *= prime
    return total


@dataclass
class Anchors:
    """A part of the anchors, with the windows of scores that each looks into."""

    keys: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


def whole_rows(column: pa.Array, scale: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat.reshape(len(column), -1) * scale)


def best_rows(vectors: DataFrame, anchors: Anchors, primes: list[int], scale: int, most: int) -> DataFrame:
    """For each anchor and window the ``most`` rows with the highest scores in
    the window, ties by key: ``anchor`` and ``slot`` (numbers), ``place``,
    ``key`` and ``score``. Every task passes on its own best."""
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = shared.value
        count, slots = own.low.shape
        best = np.full((count, slots, most), LOWEST)
        keys = np.zeros((count, slots, most), np.int64)
        left = split(own.rows, primes)
        for batch in (part for whole in batches for part in slices(whole)):
            key = batch.column(0).to_numpy()
            codes = np.unique(np.concatenate([own.labels, np.array(batch.column(1).to_pylist())]), return_inverse=True)[1]
            right = split(whole_rows(batch.column(2), scale), primes)
            for at in range(0, count, ANCHORS_AT_ONCE):
                part = slice(at, min(at + ANCHORS_AT_ONCE, count))
                score = scores([m[part] for m in left], right, primes)
                fits = (codes[:count][part, None] == codes[None, count:]) == own.same_label
                fits &= own.keys[part, None] != key[None, :]
                floor = np.maximum(own.low[part], best[part, :, -1])
                fits &= (score >= floor.min(1)[:, None]) & (score <= own.high[part].max(1)[:, None])
                i, j = np.nonzero(fits)
                found = score[i, j]
                for slot in range(slots):
                    inside = (found >= floor[i, slot]) & (found <= own.high[part][i, slot])
                    keep_best(best[part, slot], keys[part, slot], i[inside], found[inside], key[j[inside]])
        anchor, slot, place = np.nonzero(best != LOWEST)
        for start in range(0, len(anchor), 1 << 16):
            at = tuple(x[start : start + (1 << 16)] for x in (anchor, slot, place))
            yield {"anchor": at[0], "slot": at[1], "key": keys[at], "score": best[at]}

    tasks = vectors.coalesce(2 * spark.sparkContext.defaultParallelism)
    found = map_batches(tasks, run, "anchor int, slot int, key bigint, score bigint")
    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "key")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def keep_best(best: np.ndarray, keys: np.ndarray, anchor: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
    """Merge new (anchor, score, key) into the best of each anchor, in place."""
    if not len(anchor):
        return
    most = best.shape[1]
    touched = np.unique(anchor)
    anchor = np.concatenate([anchor, np.repeat(touched, most)])
    score = np.concatenate([score, best[touched].ravel()])
    key = np.concatenate([key, keys[touched].ravel()])
    order = np.lexsort((key, ~score, anchor))  # ~score falls as the score rises, also for the lowest number
    anchor, score, key = anchor[order], score[order], key[order]
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    first = place < most
    best[anchor[first], place[first]] = score[first]
    keys[anchor[first], place[first]] = key[first]


def mine_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds.

    A row's score is its inner product with the anchor, both in fixed point
    (``floor(scale * x)``); ties go to the smaller key. An anchor's positives
    are the best rows of its label. For each of them, the negatives are the
    best rows of other labels that score no more than the positive and at least
    ``least_percent`` hundredths of it. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Keys are whole numbers. Rows with the anchor's key count as the anchor, and
    other repeated rows each count. Rows with a null key or label, or a vector
    that is null, empty or holds a null or a number that is not finite, take no part.
    Vectors of different lengths never meet. Other columns are not read.
    """
    column = F.col(vector)
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = vectors.where((F.size(column) > 0) & finite & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("bigint").alias("key"), F.col(label).alias("label"), column.alias("vector"), anchors.alias("is_anchor"))
    size = F.size("vector")
    facts = good.groupBy(size.alias("size")).agg(
        F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double")).alias("most"),
        F.count_if("is_anchor").alias("anchors")).where("anchors > 0").orderBy("size").collect()
    out = vectors.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                               "positive_score bigint, negative_score bigint")
    for length, most, count in facts:
        own = good.where(size == length)
        primes = moduli(length, length * int(most * scale + 1) ** 2)
        parts = 1 + count * length * 8 // PART_BYTES
        for part in range(parts):
            chosen = own.where(F.col("is_anchor") & (F.pmod(F.xxhash64("key"), F.lit(parts)) == part)).select(
                "key", "label", "vector").toArrow().combine_chunks()
            if chosen.num_rows:
                out = out.unionAll(stored(mine_part(own.select("key", "label", "vector"), chosen, primes, scale, positives, negatives,
                                                    least_percent), "hard_negatives"))
    return out


def mine_part(rows: DataFrame, chosen: pa.Table, primes: list[int], scale: int, positives: int, negatives: int,
              least_percent: int) -> DataFrame:
    """The hard negatives of one part of the anchors."""
    count = chosen.num_rows
    every = np.full((count, 1), LOWEST + 1), np.full((count, 1), np.iinfo(np.int64).max)
    anchors = Anchors(chosen["key"].to_numpy(), np.array(chosen["label"].to_pylist()),
                      whole_rows(chosen["vector"].combine_chunks(), scale), *every, True)
    near = best_rows(rows, anchors, primes, scale, positives).toArrow()
    at = near["anchor"].to_numpy(), near["place"].to_numpy() - 1
    # Slots without a positive have an empty window.
    low, high = np.full((count, positives), np.iinfo(np.int64).max), np.full((count, positives), LOWEST)
    high[at] = near["score"].to_numpy()
    low[at] = [-(-least_percent * score // 100) for score in near["score"].to_pylist()]
    keys = np.zeros((count, positives), np.int64)
    keys[at] = near["key"].to_numpy()
    found = best_rows(rows, Anchors(anchors.keys, anchors.labels, anchors.rows, low, high, False), primes, scale, negatives)
    pairs = pa.table({"anchor": np.repeat(np.arange(count, dtype=np.int32), positives), "slot": np.tile(np.arange(positives, dtype=np.int32), count),
                      "anchor_id": np.repeat(anchors.keys, positives), "positive_id": keys.ravel(), "positive_score": high.ravel()})
    return found.join(rows.sparkSession.createDataFrame(pairs), ["anchor", "slot"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("key").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
