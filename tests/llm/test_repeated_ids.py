"""Near duplicates where an id stands for several texts, on word lists made up here."""

from statframe.llm.near_duplicates import near_duplicate_groups


def test_each_text_of_a_repeated_id_is_compared(spark):
    first, second = (" ".join(f"{x}{i}" for i in range(120)) for x in "ab")
    rows = [(1, first), (1, second), (2, first + " end"), (3, second + " end"), (4, "something else altogether, once only")]
    for order in (rows, rows[::-1]):
        found = near_duplicate_groups(spark.createDataFrame(order, "doc_id long, text string").coalesce(1)).collect()
        assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]
