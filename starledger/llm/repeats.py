"""Bringing equal stretches of text together, wherever they stand.

To find every window of a fixed length that occurs twice in a corpus, windows
that are equal must meet in one task. Each window is keyed by the smallest
hash among the short runs inside it, which equal windows share. Neighbouring
windows mostly have the same smallest run, so they travel as one stretch.
Stretches that occur whole more than once need no closer look; only those that
share a key but differ are cut out of the text and compared. Where too many
differ, they are split into parts that are sorted in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.common import discard, map_batches, map_slices, one_of_each, slices, stored, told_apart
from starledger.llm.words import RangeHash

# Stretches under one key that a single task compares; keys with more are split further.
MOST_UNDER_KEY = 2_000
# A split stretch is keyed anew every so many parts of a window, then at every window.
PARTS = 25
# Ties between the upper halves of hashes go to the leftmost run, in every task alike.
POSITION_BITS = 32


@dataclass(frozen=True)
class Units:
    """How texts are read: ``split`` gives the sequence of all texts of an
    Arrow column and where each begins; a window has ``window`` units."""

    split: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    window: int

    @property
    def run(self) -> int:
        """Units of the runs that windows are keyed by."""
        return self.window // 5


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    low, size = values, 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[: len(values) - width + 1], low[width - size :][: len(values) - width + 1])


@dataclass
class Stretches:
    """Runs of windows with one key: text, first window, number of windows,
    place of the keying run within the text, and hashes of key and content."""

    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    content: np.ndarray

    def under(self, keys: np.ndarray) -> Stretches:
        """Those with one of the sorted ``keys``."""
        at = np.minimum(np.searchsorted(keys, self.key), len(keys) - 1)
        kept = keys[at] == self.key
        return Stretches(*(getattr(self, f.name)[kept] for f in fields(self)))


def stretches(sequence: np.ndarray, begins: np.ndarray, units: Units) -> Stretches | None:
    """All windows of the texts, none crossing from one into the next."""
    window, run = units.window, units.run
    if len(sequence) < window:
        return None
    ranges = RangeHash(sequence)
    runs = ranges.each(run)
    place = np.arange(len(runs), dtype=np.uint64)
    low = sliding_minimum((runs & ~np.uint64((1 << POSITION_BITS) - 1)) | place, window - run + 1)
    anchor = (low & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    text = np.searchsorted(begins, np.arange(len(anchor)), side="right") - 1
    valid = np.arange(len(anchor)) + window <= begins[text + 1]
    change = np.ones(len(anchor), bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, len(anchor)))
    kept = valid[first]
    first, count = first[kept], count[kept]
    text, anchor = text[first], anchor[first]
    return Stretches(text, first - begins[text], count, anchor - begins[text], runs[anchor],
                     ranges.of(first, first + count + window - 1))


def parts(found: Stretches, sequence: np.ndarray, begins: np.ndarray, units: Units, block: int) -> Stretches:
    """The stretches in parts of up to ``block`` windows. Windows equally far
    from the keying run, in blocks, share a part; its key is made of all that
    such windows have in common."""
    ranges = RangeHash(sequence)
    own = np.repeat(np.arange(len(found.count)), found.count)
    place = np.arange(len(own)) - np.repeat(np.cumsum(found.count) - found.count - found.first, found.count)
    away = (found.anchor[own] - place) // block
    change = np.ones(len(own), bool)
    change[1:] = (own[1:] != own[:-1]) | (away[1:] != away[:-1])
    heads = np.flatnonzero(change)
    count = np.diff(np.append(heads, len(own)))
    own, place = own[heads], place[heads]
    text, anchor = found.text[own], found.anchor[own]
    begin = begins[text]
    last = begin + anchor - away[heads] * block
    return Stretches(text, place, count, anchor, ranges.of(last, last - block + 1 + units.window) ^ found.key[own],
                     ranges.of(begin + place, begin + place + count + units.window - 1))


def key_stretches(docs: DataFrame, key: str, text: str, units: Units, crowded: tuple[tuple[np.ndarray, int], ...] = ()) -> DataFrame:
    """One row per stretch: ``id``, ``first``, ``n``, ``anchor``, ``key``, ``content``.

    With ``crowded`` keys, only stretches under them, in parts of so many
    windows; with several, parts under the next keys are split again. The
    texts are read where they are, as joining them to the stretches would
    move all of them."""
    shared = docs.sparkSession.sparkContext.broadcast(crowded)

    def work(batch: pa.RecordBatch):
        sequence, begins = units.split(batch.column(1))
        found = stretches(sequence, begins, units)
        for keys, block in shared.value:
            if found is not None:
                found = found.under(keys)
                found = parts(found, sequence, begins, units, block) if len(found.key) else None
        if found is not None:
            yield {"id": batch.column(0).take(pa.array(found.text)), "first": found.first, "n": found.count,
                   "anchor": found.anchor, "key": found.key.view(np.int64), "content": found.content.view(np.int64)}

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(key, text), work,
                      f"id {kind}, first int, n int, anchor int, key bigint, content bigint")


@dataclass
class Sorted:
    """``whole``: stretches that occur whole elsewhere too, with ``leads`` for
    the earliest of them. ``pieces``: texts cut out for comparison."""

    whole: DataFrame
    pieces: DataFrame


def gather(docs: DataFrame, key: str, text: str, units: Units) -> Sorted:
    """Find the stretches that may hold repeated windows.

    Counting happens where the rows are before they move. Of stretches with
    equal content only the earliest is looked at further, and only if another
    content shares its key. Under a key with at most ``MOST_UNDER_KEY``
    contents these are cut out. Under others they are split, at last into
    single windows, and equal parts are counted again, so that no key brings
    more than that to one task.
    """
    rows = stored(key_stretches(docs, key, text, units), "stretches")
    whole, few, crowded = [], [], ()
    block = max(units.window // PARTS, 1)
    while True:
        # Written first: Spark splits a hot key only in a join of two plain exchanges.
        shared = stored(rows.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key"), "shared_keys")
        every, rows = rows, stored(rows.join(shared, "key"), "shared_stretches")
        discard(every)
        classes = stored(rows.groupBy("key", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct("id", "first", "n", "anchor")).alias("lead")), "classes")
        repeated = classes.where("copies > 1").select("key", "content", F.col("lead.id").alias("lead_id"),
                                                      F.col("lead.first").alias("lead_first"))
        whole.append(rows.join(repeated, ["key", "content"]).select("id", "first", "n", (
            (F.col("id") == F.col("lead_id")) & (F.col("first") == F.col("lead_first"))).alias("leads")))
        contents = stored(classes.groupBy("key").agg(F.count("*").alias("contents")).where("contents > 1"), "contents")
        differ = classes.join(contents, "key").select("lead.*", "key", "contents")
        few.append(differ.where(F.col("contents") <= MOST_UNDER_KEY))
        # At most one key for every MOST_UNDER_KEY stretches, so that all of them reach every task.
        keys = contents.where(F.col("contents") > MOST_UNDER_KEY).select("key").toArrow().column(0).to_numpy()
        if not len(keys):
            break
        crowded += ((np.sort(keys.view(np.uint64)), block),)
        rows = stored(key_stretches(docs, key, text, units, crowded), "parts")
        block = 1
    return Sorted(reduce(DataFrame.unionAll, whole), cut(asked_of(docs, reduce(DataFrame.unionAll, few), key, text), units))


def asked_of(docs: DataFrame, asked: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and ``text`` of the documents with ``asked`` stretches, and these."""
    gathered = asked.groupBy("id").agg(F.collect_list(F.struct("first", "n", "anchor", "key")).alias("asked"))
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(gathered, "id").select("id", "text", "asked")


def cut(asked: DataFrame, units: Units) -> DataFrame:
    """The asked stretches with their content: ``key``, ``id``, ``first``,
    ``n`` windows, ``units`` (packed sequence)."""

    def work(batch: pa.RecordBatch):
        sequence, begins = units.split(batch.column(1))
        out = {name: [] for name in ("key", "id", "first", "n", "units")}
        for begin, id_, rows in zip(begins.tolist(), batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            for row in rows:
                at = begin + row["first"]
                out["id"].append(id_)
                for name in ("key", "first", "n"):
                    out[name].append(row[name])
                out["units"].append(sequence[at : at + row["n"] + units.window - 1].tobytes())
        yield out

    kind = asked.schema["id"].dataType.simpleString()
    return map_slices(asked, work, f"key bigint, id {kind}, first int, n int, units binary")


def by_key(pieces: DataFrame, work: Callable[[list[dict]], dict], schema: str, most: int) -> DataFrame:
    """Apply ``work`` to the pieces of whole keys, several keys at a time up
    to about ``most`` bytes."""
    names = pieces.columns
    partitions = pieces.repartition("key").sortWithinPartitions("key", "id", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: list[pa.RecordBatch] = []
        for batch in (part for whole in batches for part in slices(whole, most // 4)):
            held.append(batch)
            keys = batch.column(0)
            if sum(b.nbytes for b in held) >= most and len(keys) and keys[0].as_py() != keys[-1].as_py():
                values = keys.to_numpy()
                end = int(np.searchsorted(values, values[-1]))
                held[-1] = batch.slice(0, end)
                yield work(pa.Table.from_batches(held).to_pydict())
                held = [batch.slice(end)]
        if held:
            yield work(pa.Table.from_batches(held).to_pydict())

    return map_batches(partitions.select(*names), run, schema)


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges as ranges that do not touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    breaks = np.flatnonzero(starts[1:] > reach[:-1])
    return starts[np.append(0, breaks + 1)], reach[np.append(breaks, len(starts) - 1)]


def remove(docs: DataFrame, find: Callable[[DataFrame], DataFrame], key: str, text: str, keep: tuple[str, ...], work: Callable,
           schema: str) -> DataFrame:
    """Apply ``work`` to the texts of a batch and their merged spans. ``find``
    gives the spans (``id``, ``first``, ``last``) of documents with ``id`` and
    ``text``. Returns the key, the columns to ``keep`` and those of ``schema``,
    which take precedence over columns of the same name."""
    new = [part.split()[0] for part in schema.split(", ")]
    names = [key, *(c for c in keep if c not in new)]
    read = told_apart(docs.select(F.col(text).alias("text"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(names)]), "c0", "text", "id")
    if read.schema["id"].dataType == read.schema["c0"].dataType:
        # The key itself, never null here. Read by the same columns and filter as in
        # ``asked_of``, the texts are shuffled once for both joins.
        read = read.where("id IS NOT NULL").select("id", "text", *[f"c{i}" for i in range(1, len(names))])
    gathered = find(one_of_each(read, "id").select("id", "text")).groupBy(F.col("id").alias("span_key")).agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    joined = read.join(gathered, F.col("id") == F.col("span_key"), "left")
    if "c0" not in read.columns:
        joined = joined.withColumn("c0", F.col("id"))

    def run(batch: pa.RecordBatch):
        ranges = [merged(np.array(a or [], np.int64), np.array(b or [], np.int64))
                  for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        yield {f"c{i}": batch.column(i + 3) for i in range(len(names))} | work(batch.column(2), ranges)

    kinds = "".join(f"c{i} {docs.schema[c].dataType.simpleString()}, " for i, c in enumerate(names))
    out = map_slices(joined.select("firsts", "lasts", "text", *[f"c{i}" for i in range(len(names))]), run, kinds + schema)
    return out.withColumnsRenamed({f"c{i}": c for i, c in enumerate(names)})
