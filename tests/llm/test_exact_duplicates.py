"""Groups of equal texts against a dictionary of all texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from starledger.llm import exact_duplicates
from starledger.llm.exact_duplicates import group_copies

SCHEMA = "doc_id bigint, text string, keep_id string, content int"


def expected(rows: list[tuple]) -> dict:
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {(doc_id, min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for doc_id in ids}


def check(spark, rows: list[tuple], partitions: int = 5) -> None:
    found = group_copies(spark.createDataFrame(rows, SCHEMA).repartition(partitions)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected(rows)
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_white_space_nulls_and_repeated_rows(spark):
    texts = ["a b", "a  b", "a\t\n b", " a b", "", None, " ", "a b", "é", "é", "x" * 300_000, "x" * 300_000 + "y", "A b"]
    rows = [(i, t, "k", i) for i, t in enumerate(texts)]
    check(spark, rows)
    check(spark, rows + rows[:4] + [(2, "another text under a used key", None, None)])


def test_an_empty_table_gives_no_rows(spark):
    assert group_copies(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [300, 1 << 20])
def test_one_text_in_a_third_of_all_rows(spark, monkeypatch, size):
    """With small tables, tasks empty theirs often and buckets are dealt again."""
    monkeypatch.setattr(exact_duplicates, "TABLE_BYTES", size)
    rng = random.Random(3)
    rows = [(i, "the same text " * 20 if i % 3 == 0 else f"text {rng.randrange(150)} " * rng.choice([1, 50]), None, 0) for i in range(900)]
    check(spark, rows)
