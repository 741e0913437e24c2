"""Manifests against hash trees built node by node; all rows are made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from statframe.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, top string, path int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """(root, siblings of each leaf on its way up)."""
    level, of, proofs = list(leaves), list(range(len(leaves))), [""] * len(leaves)
    while len(level) > 1:
        for k, node in enumerate(of):
            run = node - node % 8
            proofs[k] += "".join(level[run:node] + level[node + 1:run + 8])
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
        of = [node // 8 for node in of]
    return level[0], proofs


def leaf(row, text):
    return digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (*row[:4], text)])


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees[lang] = (own, *tree([leaf(r, r[4]) for r in own]))
    root, above = tree([trees[lang][1] for lang in langs])
    return sorted((row[0], leaf(row, row[4]), subroot, root, digest(proof + above[k]), leaf(row, row[4]) == leaf(row, row[5]))
                  for k, (own, subroot, proofs) in enumerate(trees[lang] for lang in langs) for row, proof in zip(own, proofs, strict=True))


def rows_of(sizes):
    rows, k = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            k += 1
            text = None if k % 11 == 0 else "" if k % 13 == 0 else f"Text {k} ünï \U0001f600"
            rows.append((k * 7919 % 100_003, None if k % 5 == 0 else f"s{k % 3}", lang, None if k % 17 == 0 else k, text,
                         "changed" if k % 4 == 0 else text, "x", 1))
    return rows


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 2}, {None: 8, "en": 9, "": 1}, {"en": 512, "de": 513, "é": 64, "z": 65}, {"en": 4097, None: 3},
    {f"l{i}": 1 + i % 3 for i in range(600)}])
def test_roots_and_proofs_equal_trees_built_node_by_node(spark, sizes):
    rows = rows_of(sizes)
    out = merkle_manifest.check_received(spark.createDataFrame(rows, SCHEMA).repartition(5), "received").collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in out) == expected(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in out)


def test_repeated_rows_and_ids_have_a_leaf_each(spark):
    same = (5, "s", "en", 3, "abc", "abc", "x", 1)
    rows = [same] * 11 + [(5, "s", "en", 3, "other", "other", "x", 1), (6, None, None, None, None, None, None, None)]
    out = merkle_manifest.check_received(spark.createDataFrame(rows, SCHEMA), "received").collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in out) == expected(rows)


def test_no_rows_and_other_trees(spark):
    docs = spark.createDataFrame(rows_of({"en": 70}), SCHEMA)
    assert merkle_manifest.check_received(docs.limit(0), "received").collect() == []
    by_source = merkle_manifest.manifest(docs, "doc_id", fields=("text",), order="n_chars", group="source")
    out = by_source.withColumn("folded", merkle_manifest.folded("leaf")).withColumn("wrong", merkle_manifest.folded("subroot"))
    assert out.count() == 70 and out.where(F.col("folded") != F.col("root")).count() == 0 == out.where("wrong = root").count()
