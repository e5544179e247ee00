"""Removing passages that an earlier document already has, by suffix automata.

Passages that may repeat are dealt to shards so that equal ones share a shard
(see ``repeats``). A shard's automaton knows every word sequence of the earlier
passages. Later passages stream through it word by word; its state tells how
long the text just read has been seen before, and passages seen for at least
the threshold are removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.common import read_table
from starledger.llm.repeats import Units, by_key, gather, remove
from starledger.llm.words import BETWEEN_SPACES, split_words

WORDS = 20
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Bytes of passages that one automaton holds, eight to a word.
BLOCK = 1 << 19


class SuffixAutomaton:
    """All sub-sequences of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for item in sequence:
            last = self.extend(last, item)

    def extend(self, last: int, item: int) -> int:
        after, link, length = self.next, self.link, self.length
        target = after[last].get(item)
        if target is not None:  # an earlier sequence goes on like this
            return target if length[target] == length[last] + 1 else self.split(last, item, target)
        state = len(after)
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        while last >= 0 and item not in after[last]:
            after[last][item] = state
            last = link[last]
        if last >= 0:
            target = after[last][item]
            link[state] = target if length[target] == length[last] + 1 else self.split(last, item, target)
        return state

    def split(self, last: int, item: int, target: int) -> int:
        """A state for the shorter sequences of ``target``, which from now on
        occur in more places than the longer ones."""
        after, link, length = self.next, self.link, self.length
        state = len(after)
        after.append(dict(after[target]))
        length.append(length[last] + 1)
        link.append(link[target])
        link[target] = state
        while last >= 0 and after[last].get(item) == target:
            after[last][item] = state
            last = link[last]
        return state

    def statistics(self, sequence: list[int]) -> list[int]:
        """For each place, the length of the longest known sequence ending there."""
        after, link, length = self.next, self.link, self.length
        state, matched, out = 0, 0, []
        for item in sequence:
            while state and item not in after[state]:
                state = link[state]
                matched = length[state]
            target = after[state].get(item)
            if target is not None:
                state, matched = target, matched + 1
            out.append(matched)
        return out


def seen_before(columns: dict, words: int) -> dict:
    """Word ranges of the pieces, in order of place, that earlier ones hold."""
    automaton = SuffixAutomaton()
    ids, firsts, lasts = [], [], []
    for id_, first, units in zip(columns["id"], columns["first"], columns["units"]):
        sequence = np.frombuffer(units, np.uint64).tolist()
        ends = np.flatnonzero(np.array(automaton.statistics(sequence)) >= words)
        for run in np.split(ends, np.flatnonzero(np.diff(ends) > 1) + 1) if len(ends) else ():
            ids.append(id_)
            firsts.append(first + int(run[0]) - words + 1)
            lasts.append(first + int(run[-1]) + 1)
        automaton.add(sequence)
    return {"id": ids, "first": firsts, "last": lasts}


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, BETWEEN_SPACES)
    return words.hashes(), words.first


def seen_spans(docs: DataFrame, words: int) -> DataFrame:
    """Word ranges (``id``, ``first``, ``last``) of passages seen earlier."""
    found = gather(docs, "id", "text", Units(word_hashes, words))
    kind = docs.schema["id"].dataType.simpleString()
    near = by_key(found.pieces, lambda columns: seen_before(columns, words), f"id {kind}, first bigint, last bigint", BLOCK)
    whole = found.whole.where("not leads").select(
        "id", F.col("first").cast("long").alias("first"), (F.col("first") + F.col("n") + words - 1).cast("long").alias("last"))
    return whole.unionAll(near)


def remove_seen_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """Cut out every word covered by a passage of ``words`` words that starts
    earlier in the texts: under a smaller key, or further left in the same text.

    Words are what stands between white space, compared as they are. Returns
    the key, ``kept`` (remaining words with one space between), ``n_words`` and
    ``n_removed``. A null or blank text has no words; one of fewer than
    ``words`` keeps all. Rows equal in key and text are one document: they are no repeats of each
    other and get the same result. One key with two texts stands for two
    documents. Other columns are not read.
    """
    def work(texts: pa.Array, ranges: list):
        kept, counts, removed = [], [], []
        for row, (firsts, lasts) in zip(texts.to_pylist(), ranges):
            all_words = WORD.findall((row or "").encode())
            edges = zip([0, *lasts.tolist()], [*firsts.tolist(), len(all_words)])
            left = [w for a, b in edges for w in all_words[a:b]]
            kept.append(b" ".join(left).decode())
            counts.append(len(all_words))
            removed.append(len(all_words) - len(left))
        return {"kept": kept, "n_words": counts, "n_removed": removed}

    return remove(docs, lambda rows: seen_spans(rows, words), key, text, (), work, "kept string, n_words bigint, n_removed bigint")


def documents_without_seen_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages seen earlier does to every document of ``documents``."""
    return remove_seen_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
