"""Finding benchmark passages in training text with a positional index.

Training documents are indexed in shards: every term of a shard has the
ordered list of its positions. A search takes the terms of a test passage from
the rarest in the shard to the most frequent one and keeps the passage starts
at which all lists, each shifted by the term's place in the passage, agree.
With a slack above 0 the places may differ by that many words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.common import map_batches, map_slices, read_table, slices, stored
from starledger.llm.words import LOWER_WORDS, split_words

WINDOW = 13
# Bytes of test passages that tasks get at a time, and passage starts checked at a time.
BLOCK_BYTES = 8 << 20
CANDIDATES = 1 << 20


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per shard of documents: its number, their keys, the number of words before
    each (``bounds``), the terms, and where each term's list begins
    (``lists``) in ``positions``. Numbers are packed 32-bit integers. A null
    or empty text has no words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        parts = (part for whole in batches for part in slices(whole))
        for number, batch in enumerate(parts, TaskContext.get().partitionId() << 32):
            yield {"shard": [number]} | lists_of(batch)

    def lists_of(batch: pa.RecordBatch) -> dict:
        words = split_words(batch.column(1), LOWER_WORDS, lower=True)
        terms = words.values().dictionary_encode()
        codes = terms.indices.to_numpy(zero_copy_only=False)
        order = np.argsort(codes, kind="stable").astype(np.int32)
        lists = np.searchsorted(codes[order], np.arange(len(terms.dictionary) + 1)).astype(np.int32)
        return {
            "keys": [batch.column(0).to_pylist()], "bounds": [words.first.astype(np.int32).tobytes()],
            "terms": [b" ".join(terms.dictionary.to_pylist())], "lists": [lists.tobytes()],
            "positions": [order.tobytes()],
        }

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), build,
                       f"shard bigint, keys array<{kind}>, bounds binary, terms binary, lists binary, positions binary")


@dataclass
class Passages:
    """Windows of test items: rows of term numbers, -1 beyond a short item."""

    items: list
    terms: pa.Array
    windows: np.ndarray
    item_of: np.ndarray


def passages(rows: list[tuple], window: int) -> Passages:
    """All windows of ``window`` consecutive words of (item, text) rows; an
    item of fewer words is one window, one without words none."""
    words = split_words(pa.array([r[1] for r in rows], pa.string()), LOWER_WORDS, lower=True)
    terms = words.values().dictionary_encode()
    codes = terms.indices.to_numpy(zero_copy_only=False)
    found, item_of = [], []
    for i in range(len(rows)):
        own = codes[words.first[i] : words.first[i + 1]]
        if not len(own):
            continue
        if len(own) < window:
            own = np.concatenate([own, np.full(window - len(own), -1, own.dtype)])
        found.append(np.lib.stride_tricks.sliding_window_view(own, window))
        item_of.append(np.full(len(found[-1]), i))
    if not found:
        return Passages([], terms.dictionary, np.zeros((0, window), np.int64), np.zeros(0, np.int64))
    return Passages([r[0] for r in rows], terms.dictionary, np.concatenate(found).astype(np.int64), np.concatenate(item_of))


class Shard:
    """The positional lists of one index row."""

    def __init__(self, row: dict):
        self.keys = row["keys"]
        self.bounds = np.frombuffer(row["bounds"], np.int32).astype(np.int64)
        self.terms = pa.array(row["terms"].split(b" "), pa.large_binary())
        self.lists = np.frombuffer(row["lists"], np.int32).astype(np.int64)
        self.positions = np.frombuffer(row["positions"], np.int32).astype(np.int64)
        self.span = len(self.positions) + 1
        sizes = np.diff(self.lists)
        # One sorted sequence of all lists: term number times span plus position.
        self.entries = np.repeat(np.arange(len(sizes)), sizes) * self.span + self.positions

    def search(self, tests: Passages, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows found, the word at which they start, and their document."""
        if not len(self.positions):
            return
        local = pc.index_in(tests.terms, value_set=self.terms).fill_null(-1).to_numpy(zero_copy_only=False)
        local = np.append(local, -2)  # for -1, a place beyond a short item
        terms = local[tests.windows]
        rows = np.flatnonzero((terms != -1).all(1))
        terms = terms[rows]
        sizes = np.where(terms >= 0, np.diff(self.lists)[np.maximum(terms, 0)], self.span)
        order = np.argsort(sizes, axis=1, kind="stable")
        most = sizes.min(1, initial=self.span)
        part = np.cumsum(most) // CANDIDATES
        for chosen in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(part)) + 1) if len(rows) else ():
            yield from self.intersect(rows[chosen], terms[chosen], order[chosen], most[chosen], slack)

    def intersect(self, rows, terms, order, most, slack):
        lengths = (terms >= 0).sum(1)
        rarest = terms[np.arange(len(rows)), order[:, 0]]
        which = np.repeat(np.arange(len(rows)), most)
        within = np.arange(len(which)) - np.repeat(np.cumsum(most) - most, most)
        starts = self.positions[self.lists[rarest][which] + within] - order[which, 0]
        doc = np.searchsorted(self.bounds, starts, side="right") - 1
        fits = (starts >= 0) & (doc >= 0)
        which, starts, doc = which[fits], starts[fits], doc[fits]
        fits = starts + lengths[which] <= self.bounds[doc + 1]
        which, starts, doc = which[fits], starts[fits], doc[fits]
        for k in range(1, terms.shape[1]):
            if not len(which):
                break
            place = order[which, k]
            term = terms[which, place]
            low = np.maximum(starts + place - slack, self.bounds[doc])
            high = np.minimum(starts + place + slack, self.bounds[doc + 1] - 1)
            at = np.searchsorted(self.entries, np.maximum(term, 0) * self.span + low)
            entry = self.entries[np.minimum(at, len(self.entries) - 1)]
            agrees = (term < 0) | ((at < len(self.entries)) & (entry <= term * self.span + high))
            which, starts, doc = which[agrees], starts[agrees], doc[agrees]
        if len(which):
            yield rows[which], starts, doc

    def matches(self, tests: Passages, slack: int) -> dict[int, tuple[list, list]]:
        """By document: the items found and the merged word spans they cover."""
        found = list(self.search(tests, slack))
        if not found:
            return {}
        window, start, doc = (np.concatenate([f[i] for f in found]) for i in range(3))
        end = start + (tests.windows[window] >= 0).sum(1)
        order = np.lexsort((start, doc))
        window, start, end, doc = window[order], start[order], end[order], doc[order]
        out = {}
        for part in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(doc)) + 1):
            reach = np.maximum.accumulate(end[part])
            breaks = np.flatnonzero(start[part][1:] > reach[:-1]) + 1
            base = self.bounds[doc[part[0]]]
            spans = [{"first": int(a), "last": int(b)} for a, b in zip(
                start[part][np.concatenate([[0], breaks])] - base,
                reach[np.concatenate([breaks - 1, [len(part) - 1]])] - base - 1)]
            items = {tests.items[i] for i in np.unique(tests.item_of[window[part]])}
            out[int(doc[part[0]])] = ([i for i in items if i is not None], spans)
        return out


def blocks(benchmark: DataFrame, item: str, text: str, most: int) -> Iterator[list[tuple]]:
    """The test items in blocks of at most about ``most`` bytes of text."""
    block, size = [], 0
    for row in benchmark.select(item, text).where(F.col(text).isNotNull()).toLocalIterator():
        if block and size + len(row[1]) > most:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    yield block


def search(index: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text",
           window: int = WINDOW, slack: int = 1) -> DataFrame:
    """Test passages in indexed documents, one row per indexed row, also where
    keys repeat.

    Returns the key, ``n_words``, ``items`` and ``spans`` of exact phrase
    matches (spans are merged, in words from 0, both ends included), and
    ``near_items``: items with a window whose words all stand within ``slack``
    words of their place (with slack 0 the same as ``items``). Documents
    without a match have empty arrays. Items repeated under one id count once;
    null texts and ids match nothing.

    The benchmark reaches the tasks in blocks of bounded size, each against
    every shard; the index is best stored before it is searched.
    """
    context = index.sparkSession.sparkContext
    key_type = index.schema["keys"].dataType.elementType.simpleString()
    item_type = benchmark.schema[item].dataType.simpleString()
    schema = (f"shard bigint, place int, `{key}` {key_type}, n_words bigint, items array<{item_type}>, near_items array<{item_type}>,"
              " spans array<struct<first:int,last:int>>")

    def against(block: list[tuple]) -> DataFrame:
        shared = context.broadcast(passages(block, window))

        def work(batch: pa.RecordBatch):
            for row in batch.to_pylist():
                shard = Shard(row)
                exact = shard.matches(shared.value, 0)
                near = shard.matches(shared.value, slack) if slack else exact
                count = range(len(shard.keys))
                yield {
                    "shard": [row["shard"]] * len(count), "place": count, key: shard.keys, "n_words": np.diff(shard.bounds),
                    "items": [exact.get(i, ([], []))[0] for i in count],
                    "near_items": [near.get(i, ([], []))[0] for i in count],
                    "spans": [exact.get(i, ([], []))[1] for i in count],
                }

        return map_slices(index, work, schema)

    found = [against(block) for block in blocks(benchmark, item, text, BLOCK_BYTES)]
    if len(found) == 1:
        return found[0].drop("shard", "place")
    together = reduce(DataFrame.unionAll, found).groupBy("shard", "place").agg(
        F.first(key).alias(key), F.first("n_words").alias("n_words"),
        *[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("items", "near_items")],
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    return together.withColumn("spans", F.expr("""
        aggregate(spans, cast(array() as array<struct<first:int,last:int>>), (done, next) ->
            if(size(done) > 0 and next.first <= done[size(done) - 1].last + 1,
               concat(slice(done, 1, size(done) - 1), array(named_struct(
                   'first', done[size(done) - 1].first, 'last', greatest(done[size(done) - 1].last, next.last)))),
               concat(done, array(next))))""")).drop("shard", "place")


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document how many of its words stand in a passage of a benchmark
    item. It counts as ``contaminated`` when those are a twentieth or more.
    Null and empty texts, and all texts beside an empty benchmark, have none."""
    index = stored(build_index(docs, key), "position_index")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return search(index, benchmark, key).withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of ``documents`` by ``benchmark``."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))
