"""Removing long byte strings that occur more than once, by suffix arrays.

Stretches of text that may hold a repeated string meet in one task (see
``repeats``). There the suffixes are sorted in two stages: only those smaller
than the suffix after them are sorted directly, and scanning the buckets of
first bytes puts the others in place. Strings that repeat stand next to each
other, and the common prefix of neighbours tells whether it is long enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.common import read_table
from starledger.llm.repeats import Units, by_key, gather, remove
from starledger.llm.words import flat

LENGTH = 400
# Text sorted at once.
BLOCK = 1 << 18


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one a byte shorter. Within a
    run of equal bytes the byte after the run decides; the end is smallest."""
    change = np.flatnonzero(text[1:] != text[:-1])
    after = np.searchsorted(change, np.arange(len(text)))
    inside = after < len(change)
    at = change[after[inside]]
    out = np.zeros(len(text), bool)
    out[inside] = text[at] < text[at + 1]
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in the order of their first ``depth`` bytes
    at least."""
    if not len(text):
        return np.zeros(0, np.int64)
    raw = text.tobytes()
    direct = np.flatnonzero(smaller_than_next(text)).tolist()
    direct = np.array(sorted(direct, key=lambda i: raw[i : i + depth]), np.int64)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    done = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        order = np.concatenate(bucket)
        done.append(order)
        before = order[order > 0] - 1
        before = before[text[before] > byte]
        values = text[before]
        before = before[np.argsort(values, kind="stable")]
        ends = np.cumsum(np.bincount(values, minlength=256))
        for value in np.unique(values):
            waiting[value].append(before[ends[value - 1] : ends[value]])
    return np.concatenate(done)


def prefixes_reach(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether the common prefix of each suffix and the next in ``order`` has
    at least ``length`` bytes."""
    raw, places = text.tobytes(), order.tolist()
    return np.fromiter((raw[a : a + length] == raw[b : b + length] for a, b in zip(places, places[1:])), bool,
                       max(len(places) - 1, 0))


def repeated_windows(columns: dict, length: int) -> dict:
    """Byte ranges covered by strings of ``length`` that occur in two places
    of the given pieces."""
    count = np.array(columns["n"], np.int64)
    sizes = count + length - 1
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(columns["units"]), np.uint8)
    piece = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(text)) - begins[piece] < count[piece]
    order = suffix_array(text, length)
    order = order[starts[order]]  # only strings that lie within one piece
    same = prefixes_reach(text, order, length)
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    found = np.flatnonzero(repeated[:-1])
    if not len(found):
        return {"id": [], "first": [], "last": []}
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found) > 1) | (piece[found[1:]] != piece[found[:-1]])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(found)) - 1
    own = piece[found[heads]]
    shift = np.array(columns["first"], np.int64)[own] - begins[own]
    return {"id": [columns["id"][k] for k in own], "first": found[heads] + shift, "last": found[tails] + shift + length}


def repeated_spans(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Byte ranges (``id``, ``first``, ``last``) of strings that repeat."""
    found = gather(docs, key, text, Units(flat, length))
    kind = docs.schema[key].dataType.simpleString()
    near = by_key(found.pieces, lambda columns: repeated_windows(columns, length),
                  f"id {kind}, first bigint, last bigint", BLOCK)
    whole = found.whole.select("id", F.col("first").cast("long").alias("first"),
                               (F.col("first") + F.col("n") + length - 1).cast("long").alias("last"))
    return whole.unionAll(near)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that also
    starts anywhere else in the texts, the same text included.

    Returns the key, the columns to ``keep``, ``kept`` (binary: the remaining
    bytes), ``kept_text`` (the same without characters cut in two), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs cut out). A null or empty text, or one
    shorter than ``length``, keeps what it has. All occurrences go, the first
    one too. Rows equal in key and text are one document: they are no repeats of each
    other and get the same result. One key with two texts stands for two
    documents. Other columns are not read.
    """

    def work(texts: pa.Array, ranges: list):
        rows = [t.encode() if t else b"" for t in texts.to_pylist()]
        kept = []
        for row, (firsts, lasts) in zip(rows, ranges):
            edges = zip([0, *lasts.tolist()], [*firsts.tolist(), len(row)])
            kept.append(b"".join(row[a:b] for a, b in edges))
        return {"kept": kept, "kept_text": [k.decode(errors="ignore") for k in kept], "n_bytes": [len(r) for r in rows],
                "n_removed": [len(r) - len(k) for r, k in zip(rows, kept)], "n_spans": [len(r[0]) for r in ranges]}

    return remove(docs, lambda rows: repeated_spans(rows, "id", "text", length), key, text, keep, work,
                  "kept binary, kept_text string, n_bytes bigint, n_removed bigint, n_spans bigint")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings does to every document of ``documents``."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
