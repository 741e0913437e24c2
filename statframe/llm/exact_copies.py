"""Exact copies of documents, found by comparing lists of chunk identifiers.

A text is cut into chunks at line and sentence ends, so equal passages give
equal chunks wherever they stand.  Each different chunk is stored once and has
an identifier that was checked against all others; a document is then a recipe,
the ordered list of its chunks' identifiers.  Two texts are equal exactly if
their recipes are, and recipes are a few bytes for each hundred characters: a
long document is read in place, and only its new chunks ever move.

Everything here is SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.stages import join_groups, kept
from statframe.sources.tables import read_table

#: At least 256 characters up to the end of a line or sentence; without one in reach, 4,096; the rest of the text.
CHUNK = r"(?s).{255,4095}?[.!?\n。！？]|.{1,4096}"


def chunks(text: str = "text") -> Column:
    """The chunks of a text, which joined give the text back."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CHUNK), F.lit(0))


def ambiguous_fingerprints(docs: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64) -> list[int]:
    """Fingerprints that different chunks of ``docs`` share.

    Every different chunk is compared with all others of its fingerprint.  Of n
    chunks about n * n / 2 ** 65 pairs share one: none in most corpora, some
    hundreds among 10 ** 11 chunks.
    """
    store = docs.select(F.explode(chunks()).alias("chunk")).select(fingerprint(F.col("chunk")).alias("fingerprint"), "chunk").distinct()
    return [row.fingerprint for row in store.groupBy("fingerprint").count().where("count > 1").collect()]


def with_recipes(docs: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``docs`` with ``recipe``, equal for two rows exactly if their texts are.

    It holds the fingerprints of the text's chunks in order and, for a
    fingerprint that does not identify its chunk, the chunk itself.
    """
    ambiguous = ambiguous_fingerprints(docs, fingerprint)
    # The chunks are bound to a lambda's variable, so the text is cut only once.
    recipe = F.transform(F.array(chunks()), lambda parts: F.struct(
        F.transform(parts, lambda chunk: fingerprint(chunk)).alias("chunk_ids"),
        F.filter(parts, lambda chunk: fingerprint(chunk).isin(ambiguous)).alias("spelled_out")))
    return docs.withColumn("recipe", recipe[0])


def exact_copies(docs: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) which row of its equal texts stays.

    Returns doc_id, keep_id (the largest doc_id among equal texts), group_size
    (rows with that text), kept and text_sha256.  A null text equals an empty
    one.  Repeated rows count each, and all rows with the largest id are kept.
    A null doc_id is kept only where no row of the group has an id.  No rows
    in, no rows out; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = kept(with_recipes(texts, fingerprint).select("doc_id", "recipe", F.sha2("text", 256).alias("text_sha256")), "recipes")
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    joined = join_groups(rows, kept(groups, "copies"), "recipe", "group_size")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stay."""
    return exact_copies(read_table(spark, folder, "documents"))
