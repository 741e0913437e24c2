"""Measures of single texts against a plain version, on made-up texts full of odd spaces and repeats."""

import random
import re

from statframe.llm.host_quality import text_measures


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_measures_match_a_plain_version(spark):
    draw = random.Random(5)
    pieces = ["f", "t", "r", "x0B", "u000b", "é", "😀", "#", "<a>", "\\", " ", " ", "\t", "\x0b", "\x0c", "\r", "\n", "\n"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 90))) for _ in range(300)]
    texts += [None, "", " \n ", "f\nf\n", "a b c d e " * 400, "\x0c\n\x0c\na"]
    got = text_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id").collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: plain_measures(t) for i, t in enumerate(texts)}
