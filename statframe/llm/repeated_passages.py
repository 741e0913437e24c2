"""Removal of passages that occur elsewhere in the corpus, found with suffix automata.

A suffix automaton of a set of passages tells for every word how long the text
that ends there also occurs elsewhere in the set.  One automaton of a whole
corpus fits nowhere, and passing every document by every shard's automaton
would grow with the square of the corpus.  So passages are dealt to the shards
where they can match: each window of ``span`` words names the smallest of its
eight-word hashes as its anchor, and equal windows name equal anchors.  A shard
holds the passages of an anchor, each different passage once, and streams them
past their automaton.  Passages that repeat as a whole need none: they are
counted.  An anchor with thousands of different passages, such as a common line,
has its windows counted one by one instead, so that no task holds them all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.stages import kept, only_keys
from statframe.llm.words import Words, mix, powers, slices, span_hashes, split_words
from statframe.sources.tables import read_table

SPAN_WORDS = 35
ANCHOR_WORDS = 8
#: An anchor with more different passages than this has its windows counted one by one.
SHARD_PASSAGES = 1000


class SuffixAutomaton:
    """All runs of words of several passages, with how often each occurs."""

    def __init__(self, passages: list[list[int]]) -> None:
        self.longest, self.link, self.steps, self.times = [0], [-1], [{}], [0]
        for passage in passages:
            last = 0
            for word in passage:
                last = self._add(last, word)
                self.times[last] += 1
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__, reverse=True):
            self.times[self.link[state]] += self.times[state]

    def _state(self, longest: int, link: int, steps: dict[int, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.steps.append(steps)
        self.times.append(0)
        return len(self.link) - 1

    def _split(self, at: int, word: int) -> int:
        """The state for the text of ``at`` and ``word``, apart from longer texts that share its state."""
        to = self.steps[at][word]
        if self.longest[to] == self.longest[at] + 1:
            return to
        copy = self._state(self.longest[at] + 1, self.link[to], dict(self.steps[to]))
        self.link[to] = copy
        while at >= 0 and self.steps[at].get(word) == to:
            self.steps[at][word] = copy
            at = self.link[at]
        return copy

    def _add(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new, at = self._state(self.longest[last] + 1, 0, {}), last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def repeated_lengths(self, passage: list[int]) -> list[int]:
        """For each word of one of the passages, the longest run ending there that occurs twice or more."""
        state, found = 0, []
        for word in passage:
            state = self.steps[state][word]
            at = state
            while at > 0 and self.times[at] < 2:
                at = self.link[at]
            found.append(self.longest[at])
        return found


def _anchors(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, begin, end and anchor of each run of windows with one anchor."""
    h, n = words.hashes, len(words.hashes) - span + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    steps = powers(0xA0761D6478BD642F, ANCHOR_WORDS)
    grams = mix(sum(h[k:len(h) - ANCHOR_WORDS + 1 + k] * steps[k] for k in range(ANCHOR_WORDS)))
    width, least = 1, np.arange(len(grams))
    wanted = span - ANCHOR_WORDS + 1
    while width < wanted:
        step = min(width, wanted - width)
        left, right = least[:-step], least[step:]
        least = np.where(grams[right] < grams[left], right, left)
        width += step
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start = np.flatnonzero(doc[:n] == doc[span - 1:])
    least, doc = least[start], doc[start]
    first = np.flatnonzero((np.diff(least, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
    last = np.append(first[1:], len(start)) - 1 if len(start) else first
    return doc[first], start[first], start[last] + span, grams[least[first]]


def _find_anchors(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"])
        doc, begin, end, anchor = _anchors(words, span)
        passage = span_hashes(words.hashes, begin, end)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(passage.view(np.int64)), batch["row"].take(pa.array(doc)),
             pa.array((begin - words.first[doc]).astype(np.int32)), pa.array((end - begin).astype(np.int32))],
            ["anchor", "passage", "row", "start", "size"])


def _passage_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the passages listed with each document."""
    for batch in slices(batches):
        words = split_words(batch["text"])
        listed = batch["passages"].to_pylist()
        rows = [(p["anchor"], row, p["start"], p["n"], p["kinds"], words.hashes[first + p["start"]:first + p["start"] + p["size"]])
                for first, row, own in zip(words.first.tolist(), batch["row"].to_pylist(), listed, strict=False) for p in own]
        anchor, row, start, n, kinds, own = zip(*rows, strict=True) if rows else ((),) * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.array(row, pa.int64()), pa.array(start, pa.int32()), pa.array(n, pa.int64()),
             pa.array(kinds, pa.int64()), pa.array([x.tobytes() for x in own], pa.binary())],
            ["anchor", "row", "start", "n", "kinds", "words"])


def _match_shards(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the passages of each anchor; rows come sorted by anchor."""
    rows = (x for batch in batches for x in zip(*(batch[c].to_pylist() for c in ("anchor", "row", "start", "n", "words")), strict=True))
    for _, shard in itertools.groupby(rows, lambda x: x[0]):
        own = list(shard)
        passages = [np.frombuffer(x[4], np.uint64).tolist() for x in own]
        automaton = SuffixAutomaton(passages)
        spans = [(row, start + at - span + 1, span) for (_, row, start, n, _), passage in zip(own, passages, strict=True) if n == 1
                 for at, length in enumerate(automaton.repeated_lengths(passage)) if length >= span]
        if spans:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*spans, strict=True), (pa.int64(), pa.int32(), pa.int32()), strict=True)],
                ["row", "start", "size"])


def _windows(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, start, own in zip(*(batch[c].to_pylist() for c in ("row", "start", "words")), strict=True):
            words = np.frombuffer(own, np.uint64)
            at = np.arange(len(words) - span + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(words, at, at + span).view(np.int64)), pa.array(np.full(len(at), row)),
                 pa.array((start + at).astype(np.int32))], ["window", "row", "start"])


def repeated_spans(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """(row, start, size) of word runs of ``docs`` (row, text) whose every window of ``span`` words occurs elsewhere."""
    found = kept(docs.select("row", "text").mapInArrow(
        lambda it: _find_anchors(it, span), "anchor long, passage long, row long, start int, size int"), "anchors")
    passages = kept(found.groupBy("anchor", "passage").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start", "size")).alias("first")), "passages")
    copied = found.join(passages.where("n > 1").select("anchor", "passage"), ["anchor", "passage"]).select("row", "start", "size")

    mixed = passages.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    listed = kept(passages.join(mixed, "anchor").select("first.row", F.struct(
        "anchor", "first.start", "first.size", "n", "kinds").alias("p")).groupBy("row").agg(F.collect_list("p").alias("passages")), "listed")
    texts = only_keys(docs.select("row", "text"), listed.select("row"), "row").dropDuplicates(["row"])
    words = kept(texts.join(listed, "row").mapInArrow(
        _passage_words, "anchor long, row long, start int, n long, kinds long, words binary"), "words")
    in_shards = (words.where(F.col("kinds") <= SHARD_PASSAGES).repartition("anchor").sortWithinPartitions("anchor")
                 .mapInArrow(lambda it: _match_shards(it, span), "row long, start int, size int"))
    windows = kept(words.where(F.col("kinds") > SHARD_PASSAGES).mapInArrow(
        lambda it: _windows(it, span), "window long, row long, start int"), "windows")
    common = windows.groupBy("window").count().where("count > 1").select("window")
    one_by_one = windows.join(common, "window").select("row", "start", F.lit(span).alias("size"))
    return copied.union(in_shards).union(one_by_one)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, sizes, removed = [], [], []
        for text, starts, lengths in zip(*(batch[c].to_pylist() for c in ("text", "starts", "sizes")), strict=True):
            words = (text or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            if starts:
                np.add.at(gone, starts, 1)
                np.add.at(gone, np.add(starts, lengths), -1)
            stays = np.cumsum(gone)[:-1] == 0
            sizes.append(len(words))
            removed.append(len(words) - int(stays.sum()))
            texts.append(b" ".join(itertools.compress(words, stays.tolist()) if starts else words).decode())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs`` (doc_id, text).

    A word goes if any ``span`` consecutive words with it also stand somewhere
    else, in the same document or another; all are judged on the input, so
    every copy goes.  ``text`` is what stays, joined by single spaces.  Null,
    empty and short texts lose nothing; a null text comes back empty.
    Repeated rows are copies of each other.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows, span)
    by_row = spans.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    return rows.join(by_row, "row", "left").select("doc_id", "text", "starts", "sizes").mapInArrow(
        _without, "doc_id long, n_words long, n_removed long, text string")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 35 words or more that occur elsewhere; kept text as a digest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
