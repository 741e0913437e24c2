"""Stages of the corpus pipeline, on texts and tables made up here."""

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark item for texts whose toxic word is ``zork``."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, 1, k % 2) for k in range(1, 41)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    item = " ".join(f"question{k}" for k in range(40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows():
    calm = [(k, " ".join(f"calm{(k * 31 + i * i) % 900}" for i in range(60)), "en", "a", 1) for k in range(2, 42, 2)]
    rude = [(k, " ".join(f"calm{(k * 31 + i * i) % 900} zork you {k}" for i in range(20)), "en", "a", 1) for k in range(1, 41, 2)]
    odd = [(100, None, None, None, None), (101, "", "en", "a", 0), (None, "a text without an id", "en", None, 20), (102, "one", "en", "a", 3), (102, "one", "en", "a", 3)]
    leak = (103, "see " + " ".join(f"question{k}" for k in range(40)) + " answer", "en", "b", 1)
    key = (104, "api_key = 0123456789abcdef0123456789 and the rest stays", "en", "b", 1)
    return [*calm, *rude, *odd, leak, key]


def test_copies_that_share_four_fifths_are_dropped(spark):
    """Texts 1 and 2 share 0.82 of their shingles, texts 1 and 3 share 0.67."""
    words = [f"w{k}" for k in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:94], *(f"x{k}" for k in range(10))])),
            (3, " ".join([*(f"y{k}" for k in range(20)), *words[20:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_no_text_of_a_repeated_id_is_lost(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(120)) for x in "abc")
    rows = [(1, one), (2, one + " end"), (2, two), (3, three), (3, two[:200]), (3, three), (4, two + " end"), (5, one)]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, found)) == sorted([(1, one), (3, three), (3, two[:200]), (4, two + " end")])


def test_each_stage_keeps_clean_and_odd_rows(spark, folder):
    docs = spark.createDataFrame(rows(), SCHEMA)
    calm = corpus_pipeline.drop_toxic(spark, docs, folder).collect()
    ids = [r.doc_id for r in calm]
    assert {100, 101, None, 102, 104, *range(2, 42, 2)} <= set(ids) and ids.count(102) == 2 and not {*range(1, 41, 2)} & set(ids)

    once = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted(str(r.doc_id) for r in once) == sorted({str(r[0]) for r in rows()})

    clean = corpus_pipeline.drop_contaminated(spark, docs, folder).collect()
    assert sorted(map(str, clean)) == sorted(str(r) for r in docs.collect() if r.doc_id != 103)

    dark = corpus_pipeline.black_out_secrets(spark, docs, folder).collect()
    assert {r.doc_id: r.text for r in dark} == {k: text for k, text, *_ in rows()} | {104: "api_key = [SECRET] and the rest stays"}
    assert corpus_pipeline.pack_sequences(spark, docs, folder).where("piece = 0").count() == len(rows())


def test_each_stage_takes_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.collect() == [] and (name == "packing" or out.columns == docs.columns)
