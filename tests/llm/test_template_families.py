"""Near duplicates among thousands of pages from one template, on word lists made up here."""

import random

from statframe.llm.near_duplicates import near_duplicate_groups


def test_pairs_within_a_template_family_are_found(spark):
    """Pages share 0.81 of their shingles with each other; each of the pairs shares 0.86."""
    draw = random.Random(4)
    rows, pairs = [], 300
    for i in range(3000):
        own = [f"own{i}x{k}" for k in range(23)]
        if i < 2 * pairs and i % 2:
            own[:6] = [f"own{i - 1}x{k}" for k in range(6)]
        rows.append((i, " ".join([*(f"page{k}" for k in range(200)), *own])))
    draw.shuffle(rows)
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - i % 2 if i < 2 * pairs else i for i in range(3000)}


def test_pairs_among_pages_edited_in_different_places_are_found(spark):
    """Each page replaces words of its own choice, so that no part of the pages is rare in all of them."""
    draw = random.Random(5)
    rows, sets = [], []
    for i in range(700):
        words = [f"page{k}" for k in range(200)]
        at = rows[-1][2][:1] if i % 10 == 1 else draw.sample(range(5, 195), 3)
        for k in at:
            words[k] = f"own{i - i % 10 if i % 10 == 1 else i}x{k}"
        if i % 10 == 1:
            for k in draw.sample(range(5, 195), 2):
                words[k] = f"own{i}x{k}"
        rows.append((i, " ".join(words), at))
        sets.append({tuple(words[k:k + 5]) for k in range(196)})
    group = list(range(700))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(700):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and top(i) != top(j):
                group[max(top(i), top(j))] = min(top(i), top(j))
    df = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(df).collect()} == {i: top(i) for i in range(700)}
