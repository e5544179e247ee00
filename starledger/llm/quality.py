"""A quality classifier taught by overlapping heuristics.

Each heuristic calls a text good, bad, or says nothing. Expectation
maximisation over their votes estimates how accurate each of them is and gives
every pattern of votes a probability of being good. These probabilities train
a linear scorer on hashed words, which then judges every document.

Judgements by people, where there are any, teach one of the heuristics: the
word starts that give away texts which look flawless but were judged bad, such
as abuse, in whatever languages were judged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.common import map_slices, read_table, stored
from starledger.llm.language import held_out
from starledger.llm.words import LOWER_WORDS, RangeHash, Words, flat, split_words

GOOD, BAD, SILENT = 1, 0, -1
# Bytes of the word starts that may tell a bad text; shorter words count whole.
START_BYTES = (4, 5, 6, 7, 8)
# Stands for every text in the counts of word starts, to carry their number.
ALL_TEXTS = 0


@dataclass(frozen=True)
class Fit:
    """Bounds of the fit and what makes a word start telling.

    About ``judged`` judged texts are searched for telling word starts: those
    in at least ``least`` and a share of ``common`` of the flawless texts judged
    bad, and ``odds`` times rarer in those judged good. About ``texts``
    documents with ``words`` words in total train the scorer.
    """

    judged: int = 12_000
    least: int = 4
    common: float = 0.02
    odds: float = 30.0
    texts: int = 16_000
    words: int = 3_000_000
    features: int = 1 << 18
    steps: int = 60
    rate: float = 0.05


def byte_table(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)], np.int64)


# Every byte that starts a character beyond ASCII counts as a letter.
CLASSES = {
    "letters": byte_table(lambda b: chr(b).isascii() and chr(b).isalpha() or b >= 0xC0),
    "capitals": byte_table(lambda b: 65 <= b < 91),
    "small": byte_table(lambda b: 97 <= b < 123),
    "spaces": byte_table(lambda b: b in b" \t\r\n"),
    "digits": byte_table(lambda b: 48 <= b < 58),
    "marks": byte_table(lambda b: b in b".,;:'\"()?-"),
    "stops": byte_table(lambda b: b in b".?!"),
    "all": byte_table(lambda b: b & 0xC0 != 0x80),
}


@dataclass
class Read:
    """The texts of a batch, split into words."""

    texts: pa.Array
    words: Words
    text: np.ndarray
    ranges: RangeHash

    @classmethod
    def of(cls, texts: pa.Array) -> Read:
        words = split_words(texts, LOWER_WORDS, lower=True)
        return cls(texts, words, np.repeat(np.arange(len(texts)), np.diff(words.first)), RangeHash(words.data))

    def whole(self) -> np.ndarray:
        return self.ranges.of(self.words.starts, self.words.ends)

    def starts(self, length: int) -> np.ndarray:
        """Hashes of the first bytes of every word."""
        return self.ranges.of(self.words.starts, np.minimum(self.words.starts + length, self.words.ends))


def form_votes(read: Read) -> np.ndarray:
    """One row of votes per text, on its form alone."""
    data, offsets = flat(read.texts)
    rows = len(read.texts)
    cells = np.repeat(np.arange(rows) * 256, np.diff(offsets)) + data
    seen = np.bincount(cells, minlength=256 * rows).reshape(-1, 256)
    n = {name: seen @ table for name, table in CLASSES.items()}
    hashes, text, count = read.whole(), read.text, np.diff(read.words.first)
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    repeats = np.bincount(text[1:][again], minlength=rows)
    size, odd = n["all"], n["all"] - n["letters"] - n["digits"] - n["spaces"] - n["marks"]

    def vote(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        return np.where(bad | (count == 0), BAD, np.where(good, GOOD, SILENT))

    return np.stack([
        vote(n["letters"] > 0.7 * size, n["letters"] < 0.5 * size),
        vote(n["capitals"] < 0.1 * n["letters"], n["capitals"] > n["small"]),
        vote(odd <= 0.005 * size, odd > 0.03 * size),
        vote((n["spaces"] > 0.08 * size) & (n["spaces"] < 0.3 * size), (n["spaces"] < 0.03 * size) | (n["spaces"] > 0.5 * size)),
        vote(repeats <= 0.05 * count, repeats > 0.3 * count),
        vote(n["stops"] * 60 > count, n["stops"] * 200 < count),
    ], 1).astype(np.int8)


def votes(read: Read, telling: np.ndarray) -> np.ndarray:
    """The votes on form, then that of the ``telling`` word starts: bad if a
    text has two of them. Good form earns no praise where anything is bad."""
    hits = np.zeros(len(read.texts), int)
    for length in START_BYTES if len(telling) else ():
        starts = read.starts(length)
        told = telling[np.minimum(np.searchsorted(telling, starts), len(telling) - 1)] == starts
        hits += np.bincount(read.text[told], minlength=len(hits))
    found = np.column_stack([form_votes(read), np.where(hits > 1, BAD, SILENT)]).astype(np.int8)
    faulty = (found == BAD).any(1, keepdims=True)
    return np.where(faulty & (found == GOOD), SILENT, found).astype(np.int8)


def features(read: Read, found: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed feature of every distinct word, word start and vote."""
    half = np.uint64(size // 2)
    numbers = [read.whole() % half, half + (read.starts(5) + np.uint64(1)) % (half - np.uint64(64)),
               (size - 2 - np.arange(found.shape[1]) * 3 - found).ravel().astype(np.uint64)]
    texts_of = [read.text, read.text, np.repeat(np.arange(len(found)), found.shape[1])]
    keys = np.unique(np.concatenate(texts_of) * size + np.concatenate(numbers).astype(np.int64))
    return keys // size, keys % size


def pattern_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good for each pattern of votes.

    Alternates between the probability of each pattern and, per labeller and
    class, how often it votes good, bad or not at all. It starts from the
    share of good votes, which also fixes which class is which.
    """
    seen = np.stack([patterns == v for v in (GOOD, BAD, SILENT)], -1).astype(float)
    good, bad = seen[..., 0].sum(1), seen[..., 1].sum(1)
    chance = (good + 0.5) / (good + 2 * bad + 1)
    for _ in range(rounds):
        logs = []
        for weight in (chance * counts, (1 - chance) * counts):
            share = (np.einsum("p,plv->lv", weight, seen) + 0.1) / (weight.sum() + 0.3)
            logs.append(np.einsum("plv,lv->p", seen, np.log(share)) + np.log((weight.sum() + 1) / (counts.sum() + 2)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        done = np.abs(new - chance).max() < 1e-6
        chance = new
        if done:
            break
    return chance


def telling_starts(docs: DataFrame, judgements: DataFrame, bounds: Fit) -> np.ndarray:
    """Sorted hashes of the word starts that give bad texts away.

    Near copies count once: texts whose smallest hash of three neighbouring words
    is the same are taken for one.
    """
    clear = judgements.groupBy("key").agg(F.min("good").alias("good"), F.max("good").alias("high")).where("good = high")
    share = min(1.0, bounds.judged / max(clear.count(), 1))
    drawn = clear.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)).select("key", "good")

    def read_starts(batch: pa.RecordBatch):
        read = Read.of(batch.column(0))
        flawless = ~(form_votes(read) == BAD).any(1)
        starts = np.stack([read.starts(length) for length in START_BYTES])
        whole, first = read.whole(), read.words.first
        padded = np.append(whole, np.zeros(2, np.uint64))
        runs = whole + padded[1:-1] * np.uint64(3) + padded[2:] * np.uint64(5)
        rows = np.flatnonzero(flawless)
        yield {"good": batch.column(1).take(pa.array(rows)),
               "copy": [int(runs[first[i] : max(first[i + 1] - 2, first[i] + 1)].min().view(np.int64)) for i in rows],
               "starts": [np.unique(starts[:, first[i] : first[i + 1]]).tobytes() for i in rows]}

    def count(batch: pa.RecordBatch):
        good = batch.column(0).to_numpy(zero_copy_only=False)
        parts = [np.frombuffer(part, np.int64) for part in batch.column(1).to_pylist()]
        found, place = np.unique(np.concatenate([np.full(len(parts), ALL_TEXTS), *parts]), return_inverse=True)
        sides = np.concatenate([good, np.repeat(good, [len(part) for part in parts])])
        yield {"start": found, "good": np.bincount(place[sides], minlength=len(found)),
               "bad": np.bincount(place[~sides], minlength=len(found))}

    judged = docs.join(F.broadcast(drawn), "key").select("text", "good")  # about ``judged`` keys at most
    texts = map_slices(judged, read_starts, "good boolean, copy bigint, starts binary").groupBy("good", "copy").agg(F.min("starts").alias("starts"))
    counts = map_slices(texts.select("good", "starts"), count, "start bigint, good bigint, bad bigint").groupBy("start").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    counts = stored(counts.where((F.col("bad") >= bounds.least) | (F.col("start") == ALL_TEXTS)), "word_starts")
    total = counts.where(F.col("start") == ALL_TEXTS).first()
    if total is None:
        return np.zeros(0, np.uint64)
    rows = counts.where((F.col("start") != ALL_TEXTS) & (F.col("bad") >= bounds.common * total.bad) & (
        F.col("bad") * (total.good + 1) >= bounds.odds * total.bad * (F.col("good") + 1))).select("start").collect()
    return np.sort(np.array([r.start for r in rows], np.int64).view(np.uint64))


def vote_chances(docs: DataFrame, telling: np.ndarray) -> tuple[dict[tuple, float], int, int]:
    """Posterior of every pattern of votes over all documents, and the number
    of documents and words."""

    def work(batch: pa.RecordBatch):
        read = Read.of(batch.column(0))
        patterns, place, counts = np.unique(votes(read, telling), axis=0, return_inverse=True, return_counts=True)
        words = np.bincount(place.ravel(), np.diff(read.words.first), len(patterns))
        yield {"pattern": patterns.tolist(), "n": counts, "words": words.astype(np.int64)}

    found = map_slices(docs.select("text"), work, "pattern array<tinyint>, n bigint, words bigint")
    rows = found.groupBy("pattern").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).collect()  # at most 3 to the labellers
    if not rows:
        return {}, 0, 0
    patterns = np.array([r.pattern for r in rows])
    chance = pattern_probabilities(patterns, np.array([r.n for r in rows], float))
    return {tuple(p): float(c) for p, c in zip(patterns.tolist(), chance)}, sum(r.n for r in rows), sum(r.words for r in rows)


def fit_weights(rows: list, size: int, bounds: Fit) -> np.ndarray:
    """Weights of a logistic regression on sparse rows; the last is the bias.
    A feature enters with the logarithm of how much more of the good texts
    have it, so that words common to both classes add no noise."""
    if not rows:
        return np.zeros(size + 1)
    columns = np.frombuffer(b"".join(r.found for r in rows), np.int32)
    row = np.repeat(np.arange(len(rows)), [len(r.found) // 4 for r in rows])
    target = np.array([r.target for r in rows])
    sides = [(target, 1.0), (1 - target, -1.0)]
    odds = sum(sign * np.log((np.bincount(columns, w[row], size) + 1) / (w.sum() + 2)) for w, sign in sides)
    odds[np.abs(odds) < 0.3] = 0
    weight = sum(w / (w.sum() + 1e-3) for w, _ in sides)  # both classes count the same
    used = odds[columns] != 0
    columns, row = columns[used], row[used]
    value = odds[columns]
    out, past = np.zeros(size + 1), np.full(size + 1, 1e-8)
    for _ in range(bounds.steps):
        score = np.bincount(row, out[columns] * value, len(rows)) + out[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target)
        slope = np.append(np.bincount(columns, error[row] * value, size), error.sum())
        past += slope * slope
        out -= bounds.rate * slope / np.sqrt(past)
    return out * np.append(odds, 1.0)


def training_rows(docs: DataFrame, telling: np.ndarray, chances: dict[tuple, float], share: float, bounds: Fit) -> list:
    """Features and label of an even ``share`` of the documents by hashed key."""

    def work(batch: pa.RecordBatch):
        read = Read.of(batch.column(0))
        patterns = votes(read, telling)
        row, found = features(read, patterns, bounds.features)
        parts = np.split(found.astype(np.int32), np.searchsorted(row, np.arange(1, len(patterns))))
        yield {"found": [p.tobytes() for p in parts], "target": [chances[tuple(p)] for p in patterns.tolist()]}

    drawn = docs.where(F.pmod(F.xxhash64("key", "text"), F.lit(1_000_000)) < int(share * 1_000_000))
    return map_slices(drawn.select("text"), work, "found binary, target double").collect()


def score_quality(docs: DataFrame, judgements: DataFrame | None = None, key: str = "doc_id", text: str = "text",
                  bounds: Fit = Fit()) -> DataFrame:
    """Key, ``score`` (probability of good, 0 to 1) and ``kept`` (a half or
    more), one row per row of ``docs``.

    ``judgements`` may hold a key and a boolean ``good`` for some documents;
    nulls there, and keys judged both ways, count as no judgement. A null text
    or one without a word scores 0. Equal rows get equal scores. Other columns
    are not read.
    """
    read = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    telling = np.zeros(0, np.uint64)
    if judgements is not None:
        telling = telling_starts(read, judgements.where(F.col("good").isNotNull()).select(F.col(key).alias("key"), "good"), bounds)
    chances, texts, words = vote_chances(read, telling)
    share = min(1.0, bounds.texts / max(texts, 1), bounds.words / max(words, 1))
    weights = fit_weights(training_rows(read, telling, chances, share, bounds), bounds.features, bounds)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def work(batch: pa.RecordBatch):
        read, table = Read.of(batch.column(1)), shared.value
        row, found = features(read, votes(read, telling), bounds.features)
        score = np.bincount(row, table[found], batch.num_rows) + table[-1]
        known = np.diff(read.words.first) > 0
        yield {"key": batch.column(0), "score": np.where(known, 1 / (1 + np.exp(-np.clip(score, -50, 50))), 0.0)}

    kind = read.schema["key"].dataType.simpleString()
    scored = map_slices(read, work, f"key {kind}, score double")
    return scored.select(F.col("key").alias(key), "score", (F.col("score") >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of ``documents``; ``labels`` of four fifths of
    them tell which words give bad texts away, the others are left to measure by."""
    labels = read_table(spark, folder, "labels").where(~held_out()).select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return score_quality(read_table(spark, folder, "documents"), labels).withColumn("held_out", held_out())
