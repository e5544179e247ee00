"""Language identification by words first, then by shorter and shorter
character n-grams for words that the model has never seen.

A word's score in a language is the negative logarithm of its relative
frequency there. A word unknown to every language is scored by its n-grams of
the longest length of which any is known. The language with the lowest mean
score over all words of the text wins.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.common import map_slices, read_table

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
LETTER = regex.compile(r"\p{L}")
# Score of a word or n-gram that a language has never shown: ten to the minus seven.
PENALTY = 7.0
# Words whose evidence counts towards the confidence; more of them add nothing.
EVIDENCE_WORDS = 12
# Labels whose counts are sent to every task.
MOST_LABELS = 10_000


@dataclass(frozen=True)
class Training:
    """Bounds of the model: expected documents sampled per language, words
    and n-grams of each length kept per language, the most frequent first."""

    documents: int = 3_000
    words: int = 30_000
    grams: int = 10_000
    longest: int = 4


@dataclass
class Model:
    """Scores by language: rows of ``table`` for known words and n-grams."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray
    longest: int
    seen: WordScores | None = None

    def scores(self) -> WordScores:
        """The words met so far; a task makes them for its copy of the model."""
        if self.seen is None:
            self.seen = WordScores(self)
        return self.seen


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, key: str, text: str, lang: str, most: int) -> DataFrame:
    """Labelled documents with columns ``lang`` and ``text``; of a language
    with more than ``most``, an even sample of about that many by hashed key."""
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = known.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n"))
    rows = known.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                        F.pmod(F.xxhash64(key), F.lit(1_000_000)).alias("draw"))
    # So few labels reach every task; otherwise all text would be dealt by language.
    few = len(counts.limit(MOST_LABELS + 1).collect()) <= MOST_LABELS
    return rows.join(F.broadcast(counts) if few else counts, "lang").where(F.col("draw") * F.col("n") < most * 1_000_000).select("lang", "text")


def most_frequent(counts: DataFrame, group: list[str], item: str, most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("n"), item)
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).drop("rank")


def fetched(counts: DataFrame) -> list[tuple]:
    """Rows of a table of bounded size, by way of Arrow."""
    return list(zip(*(column.to_pylist() for column in counts.select("lang", "item", "n").toArrow().columns)))


def log_frequencies(rows: list[tuple], totals: dict, languages: list[str], known: dict[str, int],
                    table: np.ndarray) -> None:
    """Enter the score of every (language, item, count) row into the table."""
    place = {name: i for i, name in enumerate(languages)}
    for lang, item, n in rows:
        row = known.setdefault(item, len(known))
        table[row, place[lang]] = min(PENALTY, -math.log10(n / totals[lang, len(item)]))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          bounds: Training = Training()) -> Model:
    """Count words and n-grams of labelled documents in Spark and fetch the
    bounded model. Rows without text or language teach nothing; with no
    labelled rows the model knows no language."""
    sample = training_sample(docs, key, text, lang, bounds.documents)
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("item"))
    words = words.groupBy("lang", "item").agg(F.count("*").alias("n")).persist()
    padded = words.select("lang", F.concat(F.lit(" "), "item", F.lit(" ")).alias("padded"), "n")
    grams = padded.select(
        "lang", "n", F.explode(F.expr(
            f"flatten(transform(sequence(1, least({bounds.longest}, length(padded))), size ->"
            " transform(sequence(1, length(padded) - size + 1), at -> substring(padded, at, size))))")).alias("item"),
    ).groupBy("lang", "item").agg(F.sum("n").alias("n")).withColumn("size", F.length("item")).persist()
    try:
        languages = sorted(r[0] for r in words.select("lang").distinct().collect())
        total = {r[0]: r[1] for r in words.groupBy("lang").agg(F.sum("n")).collect()}
        gram_total = {(r[0], r[1]): r[2] for r in grams.groupBy("lang", "size").agg(F.sum("n")).collect()}
        kept_words = fetched(most_frequent(words, ["lang"], "item", bounds.words))
        kept_grams = fetched(most_frequent(grams, ["lang", "size"], "item", bounds.grams))
    finally:
        words.unpersist()
        grams.unpersist()
    by_length = {(r[0], len(r[1])): total[r[0]] for r in kept_words}
    tables = []
    for rows, totals in ((kept_words, by_length), (kept_grams, gram_total)):
        known: dict[str, int] = {}
        table = np.full((len({r[1] for r in rows}), len(languages)), PENALTY, np.float32)
        log_frequencies(rows, totals, languages, known, table)
        tables.append((known, table))
    (words_known, word_table), (grams_known, gram_table) = tables
    return Model(languages, words_known, {g: row + len(word_table) for g, row in grams_known.items()},
                 np.concatenate([word_table, gram_table]), bounds.longest)


class WordScores(dict):
    """Row of each word in a growing table of scores; emptied when full."""

    def __init__(self, model: Model, most: int = 150_000):
        super().__init__()
        self.model, self.most = model, most
        self.table = np.zeros((most, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        self.table[row] = self.score(word)
        self[word] = row
        return row

    def score(self, word: str) -> np.ndarray | float:
        known = self.model.words.get(word)
        if known is not None:
            return self.model.table[known]
        padded = f" {word} "
        for size in range(min(self.model.longest, len(padded)), 0, -1):
            found = [g for i in range(len(padded) - size + 1)
                     if (g := self.model.grams.get(padded[i : i + size])) is not None]
            if found:
                return self.model.table[found].mean(0)
        return PENALTY

    def text(self, words: list[str]) -> np.ndarray:
        """Mean score of the words in each language."""
        total, part = np.zeros(len(self.model.languages)), self.most // 4
        for i in range(0, len(words), part):
            if len(self) + part > self.most:
                self.clear()
            rows = np.fromiter(map(self.__getitem__, words[i : i + part]), np.int64)
            total += self.table[rows].sum(0, dtype=np.float64)
        return total / len(words)


def predict(text: str | None, scores: WordScores) -> tuple[str, float]:
    """The language of a text and a confidence from 0 to 1."""
    languages = scores.model.languages
    if not text or not languages or not LETTER.search(text):
        return UNKNOWN, 0.0
    words = WORD.findall(text.lower())
    if not words:
        return UNKNOWN, 0.0
    mean = scores.text(words)
    best = int(mean.argmin())
    odds = np.exp((mean[best] - mean) * math.log(10) * min(len(words), EVIDENCE_WORDS))
    return languages[best], float(1 / odds.sum())


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predicted language of every text: ``lang_pred`` and ``score``, one row
    per row of ``docs`` with its key.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model knows no language. Equal scores go to the language
    that sorts first. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch):
        scores = shared.value.scores()
        found = [predict(t, scores) for t in batch.column(1).to_pylist()]
        yield {key: batch.column(0), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(key, text), work, f"`{key}` {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text has a language that the
    model is sure of to the degree ``least``; null and letterless texts go."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    place = names.index(text)

    def work(batch: pa.RecordBatch):
        scores = shared.value.scores()
        sure = [found[0] != UNKNOWN and found[1] >= least
                for found in (predict(t, scores) for t in batch.column(place).to_pylist())]
        kept = batch.filter(pa.array(sure, pa.bool_()))
        yield dict(zip(names, kept.columns))

    return map_slices(docs, work, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
