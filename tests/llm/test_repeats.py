"""Repeated strings, seen passages, near duplicates and components against
brute force over small invented texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starledger.llm import common, near_duplicates, repeats, suffix_array, suffix_automaton
from starledger.llm.components import connected_components

SCHEMA = "doc_id long, text string, first long"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Invented texts: nulls, short ones, and cuttings of one long passage."""
    draw = random.Random(5)
    rows = [(i, None if i % 17 == 0 else " ".join(draw.choice(["ab", "cd", "é", "x"]) for _ in range(draw.randint(0, 60))))
            for i in range(60)]
    passage = " ".join(draw.choice("abcdefgh") * 3 for _ in range(200))
    for i in range(60, 110):
        at = draw.randint(0, 500)
        rows.append((i, passage[at : at + draw.randint(50, 300)] + draw.choice(["", "!"]) + passage[: draw.randint(0, 90)]))
    return rows


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in texts], SCHEMA).repartition(3)


def test_suffix_array_orders_all_suffixes():
    draw = random.Random(1)
    for _ in range(300):
        raw = bytes(draw.choice([0, 1, 2, 255][: draw.randint(1, 4)]) for _ in range(draw.randint(0, 50)))
        order = suffix_array.suffix_array(np.frombuffer(raw, np.uint8), 99)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


@pytest.mark.parametrize("split_from", [2000, 1])
def test_repeated_strings_are_cut_everywhere(spark, texts, monkeypatch, split_from):
    monkeypatch.setattr(repeats, "MOST_UNDER_KEY", split_from)
    length, rows = 40, {i: (t or "").encode() for i, t in texts}
    seen = Counter(t[k : k + length] for t in rows.values() for k in range(len(t) - length + 1))
    found = {r.doc_id: r for r in suffix_array.remove_repeats(frame(spark, texts), length=length).collect()}
    assert len(found) == len(rows)
    for i, t in rows.items():
        covered = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            covered[k : k + length] |= seen[t[k : k + length]] > 1
        assert bytes(found[i].kept) == bytes(np.frombuffer(t, np.uint8)[~covered])
        assert found[i].n_removed == covered.sum()


@pytest.mark.parametrize("split_from", [2000, 1])
def test_only_passages_seen_earlier_are_cut(spark, texts, monkeypatch, split_from):
    monkeypatch.setattr(repeats, "MOST_UNDER_KEY", split_from)
    found = {r.doc_id: r for r in suffix_automaton.remove_seen_passages(frame(spark, texts)).collect()}
    seen = set()
    for i, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        covered = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                covered[k : k + 20] = [True] * 20
            seen.add(window)
        assert found[i].kept == " ".join(w for w, c in zip(words, covered) if not c)
        assert (found[i].n_words, found[i].n_removed) == (len(words), sum(covered))


@pytest.mark.parametrize("split_text, window", [(suffix_array.flat, 100), (suffix_automaton.word_hashes, 20)])
def test_a_passage_of_many_documents_does_not_meet_in_one_task(spark, monkeypatch, split_text, window):
    monkeypatch.setattr(repeats, "MOST_UNDER_KEY", 10)
    passage = " ".join(f"shared{i}" for i in range(24))
    rows = [(i, " ".join([*(f"a{i}b{k}" for k in range(25)), passage, *(f"c{i}d{k}" for k in range(25))]))
            for i in range(60)]  # invented texts around one passage
    found = repeats.gather(frame(spark, rows), "doc_id", "text", repeats.Units(split_text, window))
    assert max((r["count"] for r in found.pieces.groupBy("key").count().collect()), default=0) <= 10
    assert found.whole.select("id").distinct().count() == 60


def test_texts_are_shuffled_once_for_both_joins(spark, texts, scratch_dir):
    frame(spark, texts).write.parquet(f"{scratch_dir}/texts")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        cut = suffix_array.remove_repeats(spark.read.parquet(f"{scratch_dir}/texts"), length=40)
        assert len(cut.collect()) == len(texts)
        plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set(threshold, before)
    assert plan.count(f"{scratch_dir}/texts") == 1


def test_crowded_keys_are_split_without_moving_the_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_UNDER_KEY", 1)
    plans = {}

    def stored(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return common.stored(df, name)

    monkeypatch.setattr(repeats, "stored", stored)
    repeats.gather(frame(spark, texts).coalesce(2), "doc_id", "text", repeats.Units(suffix_array.flat, 40))
    assert "Join" in plans["shared_stretches"] and "Join" not in plans["parts"]


def test_searching_many_texts_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["invented text " * 200] * 1500})
    units = repeats.Units(suffix_array.flat, 200)
    tracemalloc.start()
    try:
        for part in common.slices(batch):
            repeats.stretches(*units.split(part.column(0)), units)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_no_documents_have_no_repeats(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffix_array.remove_repeats(empty).count() == 0
    assert suffix_automaton.remove_seen_passages(empty).count() == 0
    assert near_duplicates.group_duplicates(empty).count() == 0


def test_rows_delivered_twice_and_keys_used_twice(spark):
    """Invented texts: 1 comes twice, 2 and a null key stand for two texts each."""
    draw = random.Random(8)
    own = [" ".join(str(draw.random()) for _ in range(40)) for _ in range(5)]
    rows = [(1, own[0]), (1, own[0]), (2, own[1]), (2, own[2]), (None, own[3]), (None, own[4]), (3, own[1] + " and more"), (4, None)]
    docs = spark.createDataFrame([(i, t, "a", 7) for i, t in rows], "doc_id long, text string, kept_text string, n_bytes int")
    cut = [(r.doc_id, r.n_removed, r.n_bytes) for r in suffix_array.remove_repeats(docs, keep=("kept_text", "n_bytes")).collect()]
    size = [len(t) for t in own]
    assert sorted(cut, key=str) == sorted([(1, 0, size[0]), (1, 0, size[0]), (2, size[1], size[1]), (2, 0, size[2]), (None, 0, size[3]),
                                           (None, 0, size[4]), (3, size[1], size[1] + 9), (4, 0, 0)], key=str)
    seen = [(r.doc_id, r.n_removed) for r in suffix_automaton.remove_seen_passages(docs).collect()]
    assert sorted(seen, key=str) == sorted([(1, 0), (1, 0), (2, 0), (2, 0), (None, 0), (None, 0), (3, 40), (4, 0)], key=str)


def common_subsequence(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[-1], row[j + 1]))
        row = new
    return row[-1]


def test_banded_alignment_decides_like_the_full_one():
    draw = random.Random(2)
    for _ in range(1500):
        a = [draw.randrange(30) for _ in range(draw.randrange(1, 30))]
        b = list(a)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(b) + 1)
            b[at : at + draw.randrange(2)] = [draw.randrange(30)] * draw.randrange(3)
        if b:
            same = common_subsequence(a, b)
            exact = same / (len(a) + len(b) - same)
            found = near_duplicates.similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
            assert found == pytest.approx(exact) if exact >= 0.8 else found < 0.8


def test_near_copies_share_a_group_and_others_do_not(spark):
    draw = random.Random(4)
    words = [f"word{i}" for i in range(500)]
    base = [draw.choice(words) for _ in range(300)]
    rows = [(0, " ".join(base))]
    for i in range(1, 30):  # invented near copies, one word changed in each
        copy = list(base)
        copy[draw.randrange(300)] = f"changed{i}"
        rows.append((i, " ".join(copy)))
    rows += [(i, " ".join(draw.choice(words) for _ in range(300))) for i in range(30, 40)]
    rows += [(40, None), (41, None), (42, ""), (43, "%%%"), (44, "%%%"), (45, "one two"), (46, "One two!")]
    groups = dict(map(tuple, near_duplicates.group_duplicates(frame(spark, rows)).collect()))
    assert [groups[i] for i in range(30)] == [0] * 30
    assert [groups[i] for i in range(30, 43)] == list(range(30, 43))
    assert (groups[44], groups[46]) == (43, 45)


def test_all_texts_of_a_band_meet(spark):
    """Pairs of near copies, unlike each other, that all share one band only."""
    draw = random.Random(6)
    rows = []
    for i in range(0, 40, 2):  # invented texts
        own = [f"word{draw.randrange(900)}" for _ in range(60)]
        rows += [(i, " ".join(own)), (i + 1, " ".join([*own, "more"]))]
    bands = spark.createDataFrame([(i, [-1, *range(100 * i, 100 * i + near_duplicates.BANDS - 1)]) for i, _ in rows],
                                  "doc_id long, bands array<long>")
    found = near_duplicates.linked_groups(bands, frame(spark, rows), "doc_id", "text", 0.8)
    assert dict(map(tuple, found.collect())) == {i: i - i % 2 for i in range(40)}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, i) for i in range(51, 70)] + [(80, 80), (None, 3), (90, 91), (91, 90)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 10 for i in range(10, 41)} | {i: 50 for i in range(50, 70)} | {90: 90, 91: 90}
