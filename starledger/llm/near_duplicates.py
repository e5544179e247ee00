"""Near-duplicate documents by Order MinHash.

A sketch takes the two smallest hashes among a text's word shingles, each
shingle labelled with how often it has occurred before, and keeps the two in
text order: unlike plain MinHash it changes when passages change places.
Texts that share a band of sketches are candidates; an alignment of their
shingles in a band around the diagonal decides.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.common import map_slices, read_table, stored
from starledger.llm.components import connected_components
from starledger.llm.words import LOWER_WORDS, RangeHash, Words, mixed, split_words

SHINGLE = 5
SIMILARITY = 0.8
# A band joins three of 24 sketches: one, the next, and the fifth after it.
# Texts of similarity 0.8 share one of the 24 in over 99 % of cases, closer ones almost always.
BANDS, SKETCHES = 24, 3
STEPS = (1, 5)
# Texts that share a band are aligned if at least so many of their 24 sketches are equal.
# On crowded bands, 1 in 500 pairs of similarity 0.8 or more had fewer.
LEAST_EQUAL = 10
# Texts, and bytes of text, that a task compares at once with as many others.
TILE_TEXTS, TILE_BYTES = 512, 1 << 20
LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the number of
    them before each text. A shorter text has one, of all its words."""
    first = words.first
    ranges = RangeHash(words.hashes())
    counts = np.diff(first)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(own)])
    starts = np.arange(before[-1]) - np.repeat(before[:-1] - first[:-1], own)
    ends = np.minimum(starts + size, np.repeat(first[1:], own))
    return ranges.of(starts, ends), before


def numbered(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that tell apart the occurrences of a shingle within its text."""
    order = np.lexsort((values, text))
    new = np.ones(len(values), bool)
    new[1:] = (values[order][1:] != values[order][:-1]) | (text[order][1:] != text[order][:-1])
    place = np.arange(len(values))
    occurrence = np.empty(len(values), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mixed(values + occurrence * np.uint64(0xA24BAED4963EE407))


def text_sketches(values: np.ndarray, before: np.ndarray, bands: int) -> np.ndarray:
    """One row per text that has shingles: its sketches, one per band."""
    sizes = np.diff(before)
    filled = sizes > 0
    starts, sizes = before[:-1][filled], sizes[filled]
    if not len(starts):
        return np.zeros((0, bands), np.uint64)
    text = np.repeat(np.arange(len(starts)), sizes)
    values = numbered(values, text)
    sketch = np.zeros((len(starts), bands), np.uint64)
    for k, factor in enumerate(mixed(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)):
        ranks = values * factor
        ranks ^= ranks >> np.uint64(32)
        chosen = []
        for _ in range(2):
            least = np.minimum.reduceat(ranks, starts)
            at = np.flatnonzero(ranks == np.repeat(least, sizes))
            at = at[np.concatenate([[True], np.diff(text[at]) > 0])]
            ranks[at] = LARGEST
            chosen.append(at)
        sketch[:, k] = mixed(values[np.minimum(*chosen)]) + values[np.maximum(*chosen)] + np.uint64(k)
    return sketch


def band_hashes(values: np.ndarray, before: np.ndarray, bands: int, sketches: int) -> np.ndarray:
    """One row per text that has shingles: its band hashes."""
    out = sketch = text_sketches(values, before, bands)
    for step in STEPS[: sketches - 1]:
        out = mixed(out * np.uint64(31) + np.roll(sketch, -step, axis=1))
    return out


def sketch_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, digest of the text (null if null or blank) and band hashes."""

    def work(batch: pa.RecordBatch):
        texts = batch.column(1)
        values, before = shingles(split_words(texts, LOWER_WORDS, lower=True), SHINGLE)
        rows = iter(band_hashes(values, before, BANDS, SKETCHES).view(np.int64))
        yield {
            key: batch.column(0),
            "digest": [hashlib.blake2b(t.encode(), digest_size=16).digest() if t and not t.isspace() else None
                       for t in texts.to_pylist()],
            "bands": [next(rows) if n else [] for n in np.diff(before)],
        }

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(key, text), work, f"`{key}` {kind}, digest binary, bands array<bigint>")


def aligned(a: list[int], b: list[int], behind: int, ahead: int) -> int:
    """Length of the longest common subsequence of ``a`` and ``b`` within the
    band of places from ``behind`` before to ``ahead`` after the diagonal.
    One integer holds the band: a zero bit is a place where the length grows."""
    places: dict[int, list[int]] = {}
    for j, value in enumerate(b):
        places.setdefault(value, []).append(j)
    width = behind + ahead + 1
    full = (1 << width) - 1
    low, row, length = -behind, full, 0
    for i, value in enumerate(a):
        if i:
            length += not row & 1
            row = (row >> 1) | (1 << (width - 1))
            low += 1
        match = 0
        for j in places.get(value, ()):
            if low <= j < low + width:
                match |= 1 << (j - low)
        if match:
            both = row & match
            row = ((row + both) | (row - both)) & full
    return length + width - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned shingles among all shingles of two texts; 0 where the lengths
    or the band alone show that it is below ``least``."""
    needed = int(np.ceil(least * (len(a) + len(b)) / (1 + least) - 1e-9))
    if min(len(a), len(b)) < max(needed, 1):
        return 0.0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + head :][::-1] != b[len(b) - short + head :][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    rest_a, rest_b = a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist()
    same = head + tail
    if rest_a and rest_b:
        same += aligned(rest_a, rest_b, len(a) - needed, len(b) - needed)
    return same / (len(a) + len(b) - same)


def verify(pairs: DataFrame, texts: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """Candidate pairs (``a``, ``b``) with ``similar``: whether their texts
    align well enough. The side that many pairs share is joined last, where
    Spark splits a hot key."""
    joined = pairs.join(texts.select(F.col(key).alias("a"), F.col(text).alias("text_a")), "a").join(
        texts.select(F.col(key).alias("b"), F.col(text).alias("text_b")), "b")

    def work(batch: pa.RecordBatch):
        sides = []
        for column in ("text_a", "text_b"):
            values, before = shingles(split_words(batch.column(column), LOWER_WORDS, lower=True), SHINGLE)
            sides.append([values[i:j] for i, j in zip(before, before[1:])])
        yield {"a": batch.column("a"), "b": batch.column("b"),
               "similar": [similarity(x, y, least) >= least for x, y in zip(*sides)]}

    kind = texts.schema[key].dataType.simpleString()
    return map_slices(joined.select("a", "b", "text_a", "text_b"), work, f"a {kind}, b {kind}, similar boolean")


def shared_bands(unique: DataFrame, key: str) -> DataFrame:
    """``id``, ``band``, its number (``at``) and the ``next`` band of every text
    for each band that it shares with another, and how many do (``size``)."""
    following = F.concat(F.slice("bands", 2, BANDS), F.slice("bands", 1, 1))
    entries = unique.select(F.col(key).alias("id"), F.posexplode(F.arrays_zip(
        F.col("bands").alias("band"), following.alias("next"))).alias("at", "own")).select("id", "at", "own.band", "own.next")
    # Written first, as the leaders below: Spark splits a hot key only in a join of two plain exchanges.
    shared = stored(entries.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "shared_bands")
    return stored(entries.join(shared, "band"), "bands")


def first_leaders(entries: DataFrame) -> DataFrame:
    """The texts of each ``bucket`` with its ``leader``, the one that shares
    most bands with others. A bucket is a band, or a band and the next one, so
    that like texts meet early where a band holds unlike ones."""
    weights = entries.groupBy("id").agg(F.sum("size").alias("weight"))
    entries = entries.select("id", "band", "size", F.explode(F.array("band", F.xxhash64("band", "next"))).alias("bucket")).join(
        weights, "id")
    leader = stored(entries.groupBy("bucket").agg(
        F.max(F.struct("weight", F.xxhash64("id").alias("order"), "id")).alias("top")).select(
        "bucket", F.col("top.id").alias("leader")), "leaders")
    return entries.join(leader, "bucket").where(F.col("id") != F.col("leader"))


def pairs_of(met: DataFrame) -> DataFrame:
    """Each pair of ``id`` and ``leader`` once, as ``a`` and ``b``."""
    return met.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def open_bands(entries: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of bands that hold several groups, packed in tiles of bounded
    size. Those outside a band's largest group are in tiles of their own."""
    grouped = stored(entries.select("band", "at", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").join(
        texts.select("id", "size"), "id").select("band", "at", "id", "size", F.coalesce("component", "id").alias("group")), "grouped")
    sizes = grouped.groupBy("band", "group").agg(F.count("*").alias("texts"), F.sum("size").alias("bytes"))
    bands = stored(sizes.groupBy("band").agg(
        F.max(F.struct("texts", "group")).alias("top"), F.count("*").alias("groups"), F.sum("texts").alias("texts"),
        F.sum("bytes").alias("bytes")).where("groups > 1").select("band", F.col("top.group").alias("largest"), F.greatest(
            F.ceil(F.col("texts") / TILE_TEXTS), F.ceil(F.col("bytes") / TILE_BYTES)).alias("tiles")), "open_bands")
    rows = grouped.join(bands, "band").select("band", "at", "id", "group", (F.col("group") != F.col("largest")).alias("outside"),
                                              F.pmod(F.xxhash64("id"), "tiles").alias("tile")).join(texts.drop("size"), "id")
    return stored(rows.groupBy("band", "at", "outside", "tile").agg(
        F.collect_list(F.struct("id", "group", "bands", "text")).alias("rows")), "tiles")


def compare_tiles(packed: DataFrame, kind: str, least: float) -> DataFrame:
    """Links (``a``, ``b``) between texts of different groups that share a band.

    Texts outside a band's largest group meet all others of the band, tile by
    tile. A pair is looked at in the first band it shares, and aligned if its
    sketches agree, the most similar pairs first, unless links found before
    join the two groups: no task gives more links than it has groups.
    """
    left = packed.where("outside").select("band", "at", F.col("tile").alias("tile_a"), F.col("rows").alias("rows_a"))
    right = packed.select("band", "outside", F.col("tile").alias("tile_b"), F.col("rows").alias("rows_b"))
    pairs = left.join(right, "band").where("NOT outside OR tile_a <= tile_b")

    def work(batch: pa.RecordBatch):
        for row in batch.to_pylist():
            a, b = Tile(row["rows_a"]), Tile(row["rows_b"])
            links = list(linked_texts(a, b, row["at"], row["outside"] and row["tile_a"] == row["tile_b"], least))
            if links:
                yield {"a": [a.ids[i] for i, _ in links], "b": [b.ids[j] for _, j in links]}

    return map_slices(pairs.select("at", "outside", "tile_a", "tile_b", "rows_a", "rows_b"), work, f"a {kind}, b {kind}")


class Tile:
    """Texts with their shingles, sketches, bands and groups."""

    def __init__(self, rows: list[dict]):
        self.ids, self.groups = [r["id"] for r in rows], [r["group"] for r in rows]
        self.bands = np.array([r["bands"] for r in rows], np.int64)
        values, before = shingles(split_words(pa.array([r["text"] for r in rows]), LOWER_WORDS, lower=True), SHINGLE)
        self.shingles = [values[i:j] for i, j in zip(before, before[1:])]
        self.sketches = text_sketches(values, before, BANDS)


def linked_texts(a: Tile, b: Tile, at: int, same: bool, least: float):
    """Places in two tiles of texts that link different groups."""
    equal, shared = np.zeros((len(a.ids), len(b.ids)), np.int8), np.zeros((len(a.ids), len(b.ids)), bool)
    for k in range(BANDS):
        equal += a.sketches[:, k, None] == b.sketches[None, :, k]
        if k < at:
            shared |= a.bands[:, k, None] == b.bands[None, :, k]
    i, j = np.nonzero((equal >= LEAST_EQUAL) & ~shared)
    if same:
        i, j = i[i < j], j[i < j]
    leads: dict = {}

    def lead(group):
        group = freeze(group)
        while group in leads:
            group = leads[group]
        return group

    for k in np.argsort(-equal[i, j], kind="stable").tolist():
        one, other = lead(a.groups[i[k]]), lead(b.groups[j[k]])
        if one != other and similarity(a.shingles[i[k]], b.shingles[j[k]], least) >= least:
            leads[one] = other
            yield int(i[k]), int(j[k])


def freeze(group):
    """A key as something that a dictionary can hold."""
    return tuple(group.values()) if isinstance(group, dict) else group


def linked_groups(unique: DataFrame, docs: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """``node`` and ``component`` of the texts linked to others, directly or
    through others.

    One text of each band leads and is compared with all others, which joins
    most of a group with as many pairs as there are texts. Where a band still
    holds several groups, all texts outside its largest one are compared with
    the rest of the band. That work grows with the product of the two, in
    tasks of bounded size that pass on links only.
    """
    entries = shared_bands(unique, key)
    texts = stored(docs.select(key, text).join(entries.select(F.col("id").alias(key)).distinct(), key, "left_semi"), "candidates")
    links = verify(stored(pairs_of(first_leaders(entries)), "pairs"), texts, key, text, least).where("similar").select("a", "b")
    groups = stored(connected_components(links), "groups")
    described = texts.select(F.col(key).alias("id"), F.col(text).alias("text"), F.octet_length(text).alias("size")).join(
        unique.select(F.col(key).alias("id"), "bands"), "id")
    more = compare_tiles(open_bands(entries, groups, described), docs.schema[key].dataType.simpleString(), least)
    return connected_components(more.unionAll(groups.select("node", "component")))


def group_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Group of every document: ``group_id`` is the smallest key among the
    documents reachable by links of similarity ``least`` or more.

    Similarity is the number of five-word shingles (lower case, split at
    punctuation and space) that align in order, over all shingles of both.
    Exact copies always share a group and travel once. A null or blank text
    is alone in its group. Keys are taken to be unique; of a repeated key
    each row appears, with the same group. Other columns are not read.
    """
    sketches = stored(sketch_documents(docs, key, text), "sketches")
    first = sketches.where("digest is not null").groupBy("digest").agg(F.min(key).alias("first"))
    members = sketches.select(key, "digest").join(first, "digest", "left").select(
        key, F.coalesce("first", key).alias("first"))
    unique = sketches.where("digest is not null").join(first, "digest").where(F.col(key) == F.col("first"))
    groups = linked_groups(unique.dropDuplicates([key]).select(key, "bands"), docs, key, text, least).withColumnsRenamed(
        {"node": "first", "component": "group_id"})
    return members.join(groups, "first", "left").select(key, F.coalesce("group_id", "first").alias("group_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document, and whether it is kept as
    the one that stands for the group."""
    groups = group_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))
