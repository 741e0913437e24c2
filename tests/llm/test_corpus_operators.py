"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import collections
import hashlib
import itertools
import json
import os
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statframe.llm import (
    chat_format,
    components,
    decontamination,
    host_quality,
    near_duplicates,
    packed_sequences,
    repeated_passages,
    secrets,
    sequence_slots,
    token_counts,
    tokens,
)

SCHEMA = "doc_id long, text string, row long, source string"


def made_up(n=60, seed=1):
    """Invented texts with copies, edited copies, null, empty, blank and very long ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(n)]
    base = draw.choices(words, k=120)
    for k in range(12):
        copy = list(base)
        for at in draw.sample(range(len(copy)), k // 3):
            copy[at] = "new"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), None, "", " \n\t", "one", "ONE", " ".join(draw.choices(words, k=30_000))]
    return [(i, t, i % 3, f"host{i % 2}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = made_up()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(low[k:k + 5]) for k in range(max(len(low) - 4, 1))} if low else set()


def test_near_duplicate_groups_equal_brute_force(docs, nothing):
    rows, df = docs
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations([i for i in sets if sets[i]], 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(df).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeated_passages_equal_brute_force(docs, nothing, monkeypatch):
    rows, df = docs
    words = {r[0]: (r[1] or "").split() for r in rows}
    times = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {k + x for k in range(len(w) - 34) if times[tuple(w[k:k + 35])] > 1 for x in range(35)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    for limit in (1000, 1):
        monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", limit)
        got = repeated_passages.remove_repeated_passages(df).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_token_ids_equal_the_tokenizers_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r[1] for r in made_up(20)] + ["a  b\n\n c  　d", "It's 12 o'clock!  ", "\n", " x"]
    ids, first = tokens.encode(pa.array(texts), tokens.vocabulary_path())
    for text, lo, hi in zip(texts, first[:-1], first[1:], strict=True):
        assert ids[lo:hi].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_white_space_at_the_end_of_a_text_joins_nothing():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ends = ["\n", "\n\n", " ", "  ", " \t", "\n\u3000", " \u00a0", "\n\u2003"]
    for k in range(40):
        tokens._pieces.cache_clear()
        texts = [f"line{k}{end}" for end in ends] + ends + [f"one\n\nPara{k} two\n \nrest{k}", f"\n\n\nnext{k}", f"  far{k}"]
        ids, first = tokens.encode(pa.array(texts), tokens.vocabulary_path())
        for text, lo, hi in zip(texts, first[:-1], first[1:], strict=True):
            assert ids[lo:hi].tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_loses_nothing(docs, nothing):
    rows, df = docs
    path = tokens.vocabulary_path()
    encoding, _ = tokens.load(path)
    ids = {r[0]: [*encoding.encode_ordinary(r[1] or ""), 2] for r in rows}
    pieces = sequence_slots.place_pieces(df, path).collect()
    by_sequence = collections.defaultdict(list)
    for p in pieces:
        own = ids[p.doc_id][p.start:p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    for own in by_sequence.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(by_sequence) <= 1.05 * sum(map(len, ids.values())) / 1024 + 1

    found = collections.defaultdict(dict)
    for r in packed_sequences.pack(df, path, 512).collect():
        assert r.cu_seqlens[-1] == r.n_tokens == len(r.input_ids) <= 512
        for doc, start, lo, hi in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found[doc][start] = r.input_ids[lo:hi]
            assert r.position_ids[lo:hi] == list(range(hi - lo))
    assert {i: [x for s in sorted(own) for x in own[s]] for i, own in found.items()} == ids
    assert sequence_slots.place_pieces(nothing, path).count() == packed_sequences.pack(nothing, path).count() == 0


def test_context_totals(docs, nothing):
    rows, df = docs
    path = tokens.vocabulary_path()
    sizes = [len(tokens.load(path)[0].encode_ordinary(r[1] or "")) for r in rows]
    totals = token_counts.context_totals(token_counts.token_lengths(df, path)).collect()
    assert {r.n_tokens for r in totals} == set(sizes)
    for r in totals:
        assert r.truncated_total == sum(min(n, r.n_tokens) for n in sizes)
        assert r.docs_longer == sum(n > r.n_tokens for n in sizes)
        assert r.quantile == pytest.approx(sum(n <= r.n_tokens for n in sizes) / len(sizes))
    assert token_counts.context_totals(token_counts.token_lengths(nothing, path)).count() == 0


def test_chat_layouts_and_marks_round_trip(spark):
    """The chat turns are made up; they hold the template's own marks."""
    odd = r"\<s>\\[ROLE]x[TEXT]\[/INST] $1 </s>"
    text = json.dumps(odd)
    records = spark.createDataFrame([
        (1, f'{{"prompt": {text}, "response": "fine"}}'),
        (2, f'{{"messages": [{{"content": {text}, "role": "user"}}, {{"role": "assistant", "content": "fine"}}]}}'),
        (3, f'{{"conversations": [{{"from": "human", "value": {text}}}, {{"from": "gpt", "value": "fine"}}]}}'),
        (4, f'{{"other": {text}}}'),
    ], "conv_id long, j string").select("conv_id", F.parse_json("j").alias("record"))
    got = {r.conv_id: r for r in chat_format.format_digests(records).collect()}
    digest = hashlib.sha256(f"user\n{odd}\nassistant\nfine\n".encode()).hexdigest()
    assert [got[i].turns_sha256 for i in (1, 2, 3)] == [digest] * 3
    assert [got[i].loss_chars for i in (1, 2, 3)] == [4] * 3
    assert got[4].layout is None and got[4].turns_sha256 is None


def test_reordered_benchmark_item_is_found(spark, docs, nothing):
    items = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(40))), (2, None), (3, "too short")], "item_id long, text string")
    leak = " ".join([*(f"W{k}," for k in range(20, 40)), "between", *(f"w{k}" for k in range(20))])
    df = spark.createDataFrame([(7, "before " + leak, 0, ""), (8, "w1 w2 w3 w4 w5 w6", 0, ""), (9, None, 0, "")], SCHEMA).union(docs[1].where("doc_id > 9"))
    found = decontamination.contaminated(df, items).collect()
    assert [(r.doc_id, r.item_id, r.matched_words, r.tiles) for r in found] == [(7, 1, 40, 2)]
    assert decontamination.contaminated(nothing, items).count() == decontamination.contaminated(df, items.limit(0)).count() == 0


def test_host_verdicts(spark, nothing):
    good = " ".join(f"word{k}" for k in range(30))
    rows = [(i, good, "good") for i in range(40)] + [(100 + i, "same words " * 20 if i % 5 else good, "bad") for i in range(40)]
    rows += [(200, None, None), (201, "a b c d e f g h i j x a b c d e", "good")]
    got = {r.doc_id: r for r in host_quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].kept and not got[100].kept and not got[101].kept and not got[100].base_failed
    assert (got[200].n_words, got[200].base_failed, got[201].n_repeat_words) == (0, True, 10)
    assert host_quality.quality_verdicts(nothing).count() == 0


def test_secrets_are_found_and_blacked_out(spark, nothing):
    """All keys here are made up."""
    draw = random.Random(5)
    rows = [(i, f'some text token = "{"".join(draw.choices("0123456789abcdef", k=40))}" and more', 0, "") for i in range(30)]
    rows += [(100 + i, f"a {'thetionander' * 2}{'abc'[i % 3]} long word {draw.randrange(10**15, 10**16)}", 0, "") for i in range(30)]
    df = spark.createDataFrame([*rows, (500, None, 0, ""), (501, "", 0, "")], SCHEMA)
    assert {r.doc_id for r in secrets.find_secrets(df, "doc_id").collect()} == set(range(30))
    clean = {r.doc_id: r.text for r in secrets.redact(df).collect()}
    assert clean[0] == 'some text token = "[SECRET]" and more' and clean[100] == rows[30][1] and clean[500] is None and len(clean) == 62
    assert secrets.find_secrets(nothing, "doc_id").count() == 0
