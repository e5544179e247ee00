"""From raw documents to token ids: the corpus pipeline.

Documents without a recognisable language go, one document of each group of
near duplicates stays, passages that several documents share are cut out,
documents with benchmark passages go, and the rest is encoded. Every stage is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import bpe, contamination, language, near_duplicates, suffix_array
from starledger.llm.common import one_of_each, read_table, stored, told_apart

# Bytes; passages of fifty words are longer than this in any of the languages.
SHARED_PASSAGE = 200
# Name of the column that tells documents apart while a stage decides on them.
ROW = "_document"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach. Null texts
    and texts without letters go."""
    return language.keep_identified(docs, language.train(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, the document with the smallest id.
    Null and blank texts are groups of their own. Of rows equal in id and text
    one stays; two texts under one id are two documents."""
    rows = told_apart(docs, "doc_id", "text", ROW)
    groups = near_duplicates.group_duplicates(rows, key=ROW)
    copies = stored(groups.where(F.col(ROW) != F.col("group_id")).select(ROW), "copies")
    return one_of_each(rows.join(copies, ROW, "left_anti"), ROW).select(docs.columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the strings that occur in more than one place.
    A character of which only a part would be left goes with them. A null
    text becomes empty."""
    rest = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("rest")
    cut = suffix_array.remove_repeats(docs.select("doc_id", "text", rest), length=SHARED_PASSAGE, keep=("rest",))
    return cut.select("rest.*", F.col("kept_text").alias("text"), F.char_length("kept_text").cast("long").alias("n_chars")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    rows = told_apart(docs, "doc_id", "text", ROW)
    found = contamination.contamination(rows, read_table(spark, sf_dir, "benchmark"), ROW)
    return rows.join(stored(found.where("contaminated").select(ROW), "contaminated"), ROW, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the text they decode to."""
    return bpe.encode_and_decode(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", keep_one_of_each_group),
    ("shared passages", cut_shared_passages),
    ("benchmark contamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
