"""From raw documents to packed training sequences.

Toxic documents go first, then all but one of each group of near duplicates,
then documents that hold benchmark items.  Secrets in what stays are blacked
out, and the clean texts are packed into sequences.  Every stage's result is
written before the next begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm import decontamination, near_duplicates, secrets, sequence_slots, toxicity
from statframe.llm.stages import kept, only_keys, without_keys
from statframe.llm.tokens import vocabulary_path
from statframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models do not reject; the labels of ``folder`` teach them.

    Rows without a text stay, and equal rows share their fate.
    """
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.keep_ordinary(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 0.8 of its shingles or more, the one with the smallest id.

    Rows without a word or an id stay.  Of repeated rows one stays.  Where an id
    stands for several texts, each is a document of its own, after all others.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = rows.where("doc_id is not null").groupBy("doc_id").count()
    repeated = kept(ids.where("count > 1").select("doc_id"), "repeated")
    free = F.lit((ids.agg(F.max("doc_id")).first()[0] or 0) + 1) + F.monotonically_increasing_id()
    again = kept(only_keys(rows, repeated, "doc_id").dropDuplicates(["doc_id", "text"]).withColumn("doc_id", free), "texts")
    rows = without_keys(rows, repeated, "doc_id").unionByName(again)
    copies = near_duplicates.near_duplicate_groups(rows, percent=80).where("not kept").select("doc_id")
    return without_keys(rows.select("row", "doc_id"), kept(copies, "copies"), "doc_id").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark in ``folder``; rows without a text or an id stay."""
    leaks = decontamination.contaminated(docs, read_table(spark, folder, "benchmark"))
    return without_keys(docs, kept(leaks.select("doc_id").distinct(), "leaks"), "doc_id")


def black_out_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows, with secrets in their texts replaced; a null text stays null."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 1024 tokens.

    A null text is one end-of-text token; repeated rows are placed each.
    """
    return sequence_slots.place_pieces(docs, vocabulary_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", black_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
