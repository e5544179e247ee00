"""Rows of equal content, by Grace hash deduplication.

Rows are dealt into buckets by a hash of their content. Spark's shuffle writes
the buckets to disk, and a bucket that is too large is dealt again by another
hash, until each fits a table in memory. That table is a Python dictionary: it
finds a slot by open addressing and compares the complete content, so texts
that only share a hash stay apart. Every task first reduces its own rows in
the same way, so a content that a third of all rows share reaches its bucket
once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.common import map_batches, read_table, slices, stored

# Bytes of different contents that one table holds.
TABLE_BYTES = 32 << 20
# Bytes of contents sent on at a time.
SEND_BYTES = 4 << 20


def _least(a: tuple, b: tuple) -> tuple:
    """The lesser of two (key, row) pairs; a null key comes last."""
    return min(a, b, key=lambda pair: (pair[0] is None, pair[0] if pair[0] is not None else 0, pair[1]))


def reduce_tasks(rows: DataFrame) -> DataFrame:
    """Every row of ``rows`` (key, content) with a number of its own (``row``)
    and that of its ``lead``, the first row with its content that the task's
    table holds; and one row per lead with its ``content``, ``copies`` and the
    least key (``first_key``, ``first_row``) among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        row = TaskContext.get().partitionId() << 40
        table: dict[bytes, list] = {}
        held = 0

        def leads() -> Iterator[dict]:
            part, size = [], 0
            for content, (lead, first, copies) in table.items():
                part.append((lead, *first, copies, content))
                size += len(content)
                if size >= SEND_BYTES:
                    yield _lead_rows(part)
                    part, size = [], 0
            if part:
                yield _lead_rows(part)

        for batch in (part for whole in batches for part in slices(whole)):
            found = []
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                entry = table.get(content)
                if entry is None:
                    entry = table[content] = [row, (key, row), 0]
                    held += len(content)
                elif key is None or entry[1][0] is None or key < entry[1][0]:
                    entry[1] = _least(entry[1], (key, row))
                entry[2] += 1
                found.append(entry[0])
                row += 1
            count = len(found)
            none = pa.nulls(count)
            yield {"key": batch.column(0), "row": range(row - count, row), "lead": found, "first_key": none, "first_row": none,
                   "copies": none, "size": none, "content": none}
            if held >= TABLE_BYTES:
                yield from leads()
                table, held = {}, 0
        yield from leads()

    kind = rows.schema["key"].dataType.simpleString()
    return map_batches(rows.select("key", "content"), run, f"key {kind}, row bigint, lead bigint, first_key {kind}, "
                       "first_row bigint, copies bigint, size bigint, content binary")


def _lead_rows(part: list[tuple]) -> dict:
    lead, first_key, first_row, copies, content = zip(*part)
    none = pa.nulls(len(part))
    return {"key": none, "row": none, "lead": lead, "first_key": first_key, "first_row": first_row, "copies": copies,
            "size": [len(c) for c in content], "content": content}


def compare_buckets(leads: DataFrame, describe: Callable[[bytes], object], kind: str) -> DataFrame:
    """For every lead the first row of its content, the number of copies, and
    ``described``, the content as ``describe`` gives it. The latter appears
    once per content if ``kind`` is binary, else for every lead."""
    key = leads.schema["first_key"].dataType.simpleString()
    once = kind == "binary"

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = (record for whole in batches for part in slices(whole)
                   for record in zip(*[c.to_pylist() for c in part.columns]))
        for _, bucket in groupby(records, key=lambda record: record[0]):
            table: dict[bytes, list] = {}
            for _, lead, first_key, first_row, copies, content in bucket:
                entry = table.get(content)
                if entry is None:
                    table[content] = [(first_key, first_row), copies, [lead]]
                else:
                    entry[0] = _least(entry[0], (first_key, first_row))
                    entry[1] += copies
                    entry[2].append(lead)
            part, size = [], 0
            for content, (first, copies, found) in table.items():
                described = describe(content)
                part.extend((lead, *first, copies, described if i == 0 or not once else None) for i, lead in enumerate(found))
                size += len(content)
                if size >= SEND_BYTES:
                    yield dict(zip(("lead", "first_key", "first_row", "copies", "described"), zip(*part)))
                    part, size = [], 0
            if part:
                yield dict(zip(("lead", "first_key", "first_row", "copies", "described"), zip(*part)))

    names = ["bucket", "lead", "first_key", "first_row", "copies", "content"]
    dealt = leads.select(*names).repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(dealt, tables, f"lead bigint, first_key {key}, first_row bigint, copies bigint, described {kind}")


def find_copies(rows: DataFrame, describe: Callable[[bytes], object], kind: str) -> tuple[DataFrame, DataFrame]:
    """Compare the ``content`` (binary, not null) of all ``rows``.

    Returns the members (``key``, ``row``, ``lead``) and, for every lead, its
    content's ``first_key``, ``first_row``, ``copies`` and ``described``.
    Buckets too large for a table are dealt again by another hash, unless they
    hold one content only, which takes one slot however many rows it has.
    """
    reduced = stored(reduce_tasks(rows), "task_copies")
    waiting = reduced.where("copies IS NOT NULL").withColumn("hash", F.xxhash64("content"))
    found, level = [], 0
    while True:
        total = waiting.agg(F.sum("size")).first()[0] or 0
        bucket = F.pmod(F.xxhash64("hash", F.lit(level)), F.lit(1 + total // TABLE_BYTES))
        dealt = waiting.withColumn("bucket", bucket)
        large = stored(dealt.groupBy("bucket").agg(F.sum("size").alias("bytes"), (F.min("hash") == F.max("hash")).alias("one")).where(
            (F.col("bytes") > 4 * TABLE_BYTES) & ~F.col("one")).select("bucket"), "large_buckets")
        if large.isEmpty():
            found.append(compare_buckets(dealt, describe, kind))
            break
        found.append(compare_buckets(dealt.join(large, "bucket", "left_anti"), describe, kind))
        waiting, level = stored(dealt.join(large, "bucket", "left_semi").drop("bucket"), "dealt_again"), level + 1
    groups = found[0]
    for part in found[1:]:
        groups = groups.unionAll(part)
    return reduced.where("copies IS NULL").select("key", "row", "lead"), groups


def one_space(text: str | Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``keep_id`` (the smallest key among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after every run of white space
    became one space. Null texts count as empty, and all of these are one
    group. Exactly one row of a group is kept, also where rows repeat with
    their key. A null key comes after all others. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), one_space(F.col(text)).cast("binary").alias("content"))
    members, groups = find_copies(rows, lambda content: hashlib.sha256(content).hexdigest(), "string")
    return members.join(groups, "lead").select(
        F.col("key").alias(key), F.col("first_key").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first_row")).alias("kept"), F.col("described").alias("text_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every row of ``documents`` belongs to."""
    return group_copies(read_table(spark, folder, "documents"))
