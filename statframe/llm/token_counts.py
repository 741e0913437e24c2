"""Exact token totals of a corpus for every context limit, from a histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.llm.stages import kept
from statframe.llm.tokens import encode, vocabulary_path
from statframe.llm.words import slices
from statframe.sources.tables import read_table

_BLOCK = 512


def token_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(n_tokens, n_docs) of each run of documents; a null text has no tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lengths, docs_of = np.unique(np.diff(encode(batch["text"], vocabulary)[1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(docs_of)], ["n_tokens", "n_docs"])

    return docs.select("text").mapInArrow(count, "n_tokens long, n_docs long")


def context_totals(lengths: DataFrame) -> DataFrame:
    """What each context limit keeps, from (n_tokens, n_docs) rows.

    One row per length that occurs, taken as the limit ``n_tokens``: documents
    of exactly, at least and more than that length, the tokens of all documents up to it,
    the total when every longer document is truncated to it, the tokens that this
    drops, and ``quantile``, the share of documents that fit.  A limit between
    two rows keeps what the lower row keeps plus one token per longer document
    and step.  No rows in, no rows out.

    Sums run within blocks of lengths and then over the blocks, so no task
    sorts all lengths.
    """
    by_length = kept(lengths.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")), "lengths")  # read twice below
    by_length = by_length.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
    blocks = by_length.groupBy("block").agg(F.sum("n_docs").alias("docs"),
                                            F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select(
        "block", F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("tokens").over(after), F.lit(0)).alias("tokens_after"),
        F.sum("docs").over(every).alias("all_docs"), F.sum("tokens").over(every).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = (by_length.join(blocks, "block")
            .withColumn("docs_longer", F.col("docs_after") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
            .withColumn("tokens_longer", F.col("tokens_after") + F.coalesce(
                F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0))))
    cut = F.col("tokens_longer") - F.col("docs_longer") * F.col("n_tokens")
    return sums.select(
        "n_tokens", "n_docs", (F.col("docs_longer") + F.col("n_docs")).alias("docs_at_least"), "docs_longer",
        (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens_up_to"),
        (F.col("all_tokens") - cut).alias("truncated_total"), cut.alias("tokens_dropped"),
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return context_totals(token_lengths(read_table(spark, folder, "documents"), vocabulary_path()))
