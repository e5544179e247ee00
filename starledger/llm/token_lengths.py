"""Exact histogram of document lengths in tokens, and what any context limit
costs: suffix sums over the lengths answer totals, quantiles and truncated
totals without a second look at the texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.bpe import encode_text, pieces_of, tokenizer_source
from starledger.llm.common import map_slices, read_table, stored

# Lengths are added up in ranges of this width first, so that no task sees them all.
RANGE = 1024


def length_histogram(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Number of documents (``n_docs``) per encoded length (``n_tokens``).

    A null or empty text has length 0; repeated rows count each. Tasks add up
    their own documents first, so a length shared by many costs one row each.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer))

    def work(batch: pa.RecordBatch):
        pieces = pieces_of(source.value)
        yield {"n_tokens": [len(encode_text(t or "", pieces)) // 4 for t in batch.column(0).to_pylist()]}

    lengths = map_slices(docs.select(text), work, "n_tokens bigint")
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as context limit: documents and
    tokens that fit whole, the share of documents at most as long (the
    quantile), documents cut, and tokens left when each text is cut there.

    Between two lengths a < limit < b that follow each other, the tokens left
    are ``fitting_tokens`` at a plus limit times ``longer_docs`` at a.
    """
    rows = histogram.select("n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
                            F.floor(F.col("n_tokens") / RANGE).alias("range"))
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = Window.partitionBy()
    ranges = rows.groupBy("range").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum")).select(
        "range",
        F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("sum").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(all_ranges).alias("all_docs"),
        F.sum("sum").over(all_ranges).alias("all_tokens"),
    )
    longer = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer_docs = F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    longer_tokens = F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    sums = rows.join(ranges, "range").select(
        "n_tokens", "n_docs", longer_docs.alias("longer_docs"), "all_docs",
        (F.col("all_tokens") - longer_tokens).alias("fitting_tokens"))
    return sums.select(
        "n_tokens", "n_docs",
        (F.col("all_docs") - F.col("longer_docs")).alias("fitting_docs"),
        ((F.col("all_docs") - F.col("longer_docs")) / F.col("all_docs")).alias("quantile"),
        "fitting_tokens", "longer_docs",
        (F.col("fitting_tokens") + F.col("n_tokens") * F.col("longer_docs")).alias("truncated_tokens"),
    )


def token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """The histogram of ``documents`` with its totals for every context limit."""
    return context_limits(stored(length_histogram(read_table(spark, folder, "documents")), "token_lengths"))


CONTEXT_LIMITS_SQL = """
SELECT n_tokens, n_docs,
       sum(n_docs) OVER up AS fitting_docs,
       sum(n_docs) OVER up / sum(n_docs) OVER () AS quantile,
       sum(n_tokens * n_docs) OVER up AS fitting_tokens,
       sum(n_docs) OVER () - sum(n_docs) OVER up AS longer_docs,
       sum(n_tokens * n_docs) OVER up + n_tokens * (sum(n_docs) OVER () - sum(n_docs) OVER up) AS truncated_tokens
FROM histogram WINDOW up AS (ORDER BY n_tokens)
"""
