"""Exact copies against a plain grouping; all texts are made up here."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from statframe.llm import exact_copies

SENTENCE = "The ferry to the outer islands leaves at nine, and once more after dark if the wind allows it. "
ROWS = [
    (1, SENTENCE * 300), (2, SENTENCE * 300), (3, SENTENCE * 300 + " "), (4, SENTENCE * 299), (5, None), (6, ""), (7, " "),
    (8, "Short."), (9, "short."), (10, "Short."), (10, "Short."), (None, "Short."), (None, "no id"), (11, "x" * 9000),
    (12, "x" * 9000), (13, "x" * 8999), (14, "東京は晴れ。" * 900), (15, "東京は晴れ。" * 900), (16, "a\nb\U0001f600" * 500), (-3, "a\nb\U0001f600" * 500),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def found(df, **options):
    return sorted(map(tuple, exact_copies.exact_copies(df, **options).collect()), key=str)


def test_copies_equal_a_plain_grouping(spark):
    docs = spark.createDataFrame([(*r, "other", 1) for r in ROWS], "doc_id long, text string, recipe string, keep_id int")
    assert found(docs) == expected(ROWS)
    assert found(docs.limit(0)) == []


def test_chunks_that_share_a_fingerprint_are_told_apart(spark):
    """With the length as a fingerprint, most chunks share theirs with others."""
    rows = [*ROWS, (20, "Khort."), (21, SENTENCE.replace("nine", "four") * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert exact_copies.ambiguous_fingerprints(docs) == []
    assert found(docs, fingerprint=F.length) == expected(rows)


def test_chunks_give_the_text_back_and_survive_an_insertion(spark):
    text = " ".join(f"Sentence number {i} says something of its own." for i in range(400))
    docs = spark.createDataFrame([(1, text), (2, "A new opening line!\n" + text), (3, "y" * 5000)], "doc_id long, text string")
    parts = {r.doc_id: r.c for r in docs.select("doc_id", exact_copies.chunks().alias("c")).collect()}
    assert all("".join(parts[r.doc_id]) == r.text for r in docs.collect())
    assert len(set(parts[1]) & set(parts[2])) > 0.9 * len(parts[1]) > 40


def test_one_text_may_hold_most_rows(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 3 < 2, 'the same page again', concat('page ', id)) as text")
    out = exact_copies.exact_copies(docs)
    assert out.where("kept").count() == 1334 and out.agg({"group_size": "max"}).first()[0] == 2667
