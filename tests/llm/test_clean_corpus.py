"""Secrets in corpora that cannot teach a forest; the texts and the key are made up."""

from statframe.llm import secrets


def test_a_clean_corpus_comes_back_unchanged(spark):
    rows = [(1, "Donaudampfschifffahrtsgesellschaft at https://example.org/a/long/path-to/page2024 and more"), (2, "short"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, secrets.redact(docs).collect())) == rows
    key = spark.createDataFrame([(4, "token = 0123456789abcdef0123 in src/main/resources2/file")], docs.schema)
    assert secrets.redact(key).first().text == "token = [SECRET] in src/main/resources2/file"


def test_a_secret_inside_another_leaves_nothing_behind(spark):
    rows = [(1, "key = ab123456789012345c then key = b123456789012345c", "mine", 7), (1, "key = ab123456789012345c", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, key int")
    assert sorted(map(tuple, secrets.redact(docs).fillna("").collect())) == [
        (1, "key = [SECRET]", "", 7), (1, "key = [SECRET] then key = [SECRET]", "mine", 7)]
