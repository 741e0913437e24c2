"""Documents that hold benchmark items, found by greedy string tiling.

Five-word seeds that a document shares with an item propose the pair.  Tiling
then looks for the longest run of words that both have and that no tile covers
yet, marks it in both, and goes on with the next longest, down to five words.
Runs of one length are compared by rolling hashes.  The share of an item's
words under tiles tells how much of it a document gives away, also when its
sentences come in another order or with others in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.words import slices, span_hashes, split_words
from statframe.sources.tables import read_table

TILE_WORDS = 5
COVERAGE = 0.6
#: Items are compared in blocks of about this many characters, each sent to every task.
BLOCK_CHARS = 20_000_000
_FILTER = 1 << 22
SCHEMA = "doc_id long, item_id long, item_words int, matched_words int, tiles int, coverage double"


def tile(item: np.ndarray, doc: np.ndarray, least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """(place in item, place in doc, words) of each tile, longest first; equal words have equal values."""
    free_item, free_doc, tiles = np.ones(len(item), bool), np.ones(len(doc), bool), []
    size = min(len(item), len(doc))
    while size >= least:
        starts = [_free_runs(free, size) for free in (free_item, free_doc)]
        if not len(starts[0]) or not len(starts[1]):
            size -= 1
            continue
        own, other = (span_hashes(x, s, s + size) for x, s in zip((item, doc), starts, strict=True))
        order = np.argsort(other, kind="stable")
        at = np.searchsorted(other[order], own, "left")
        for k in np.flatnonzero(np.isin(own, other)):
            i = starts[0][k]
            for o in order[at[k]:]:
                j = starts[1][o]
                if other[o] != own[k] or not free_item[i:i + size].all():
                    break
                if free_doc[j:j + size].all():
                    tiles.append((int(i), int(j), size))
                    free_item[i:i + size] = free_doc[j:j + size] = False
        size -= 1
    return tiles


def _free_runs(free: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` words in a row are free."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[size:] == taken[:-size])


class _Items:
    """Seeds of a block of items, and a small table that turns most other seeds away."""

    def __init__(self, table: pa.Table) -> None:
        self.ids = table["item_id"].to_numpy()
        words = split_words(table["text"], lower=True, letters=True)
        self.hashes, self.first = words.hashes, words.first
        item = np.repeat(np.arange(len(self.ids)), np.diff(words.first))
        start = np.flatnonzero(item[:max(len(item) - TILE_WORDS + 1, 0)] == item[TILE_WORDS - 1:])
        seeds = span_hashes(words.hashes, start, start + TILE_WORDS)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.place, self.item = seeds[order], start[order], item[start][order]


def _find_items(docs: DataFrame, items: _Items, coverage: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(_FILTER, bool)
        likely[(items.seeds & np.uint64(_FILTER - 1)).astype(np.int64)] = True
        for batch in slices(batches):
            words = split_words(batch["text"], lower=True, letters=True)
            start = np.arange(max(len(words.hashes) - TILE_WORDS + 1, 0))
            seeds = span_hashes(words.hashes, start, start + TILE_WORDS)
            start = np.flatnonzero(likely[(seeds & np.uint64(_FILTER - 1)).astype(np.int64)])
            low = np.searchsorted(items.seeds, seeds[start], "left")
            many = np.searchsorted(items.seeds, seeds[start], "right") - low
            hit = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
            at = np.repeat(start, many)
            doc = np.searchsorted(words.first, at, "right") - 1
            pairs, which = np.unique(np.stack([doc, items.item[hit]], 1), axis=0, return_inverse=True)
            order = np.argsort(which, kind="stable")
            found = []
            for (d, i), own in zip(pairs.tolist(), np.split(order, np.cumsum(np.bincount(which))[:-1]) if len(pairs) else [], strict=True):
                item = items.hashes[items.first[i]:items.first[i + 1]]
                covered = np.zeros(len(item) + 1, np.int64)
                places = np.unique(items.place[hit[own]]) - items.first[i]
                covered[places] += 1
                np.add.at(covered, places + TILE_WORDS, -1)
                if (np.cumsum(covered) > 0).sum() < coverage * len(item):
                    continue
                lo = max(words.first[d], at[own].min() - len(item))
                hi = min(words.first[d + 1], at[own].max() + TILE_WORDS + len(item))
                tiles = tile(item, words.hashes[lo:hi])
                matched = sum(t[2] for t in tiles)
                if matched >= coverage * len(item):
                    found.append((batch["doc_id"][d].as_py(), int(items.ids[i]), len(item), matched, len(tiles), matched / len(item)))
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, row, strict=True)) for row in found], _ARROW)

    return docs.mapInArrow(search, SCHEMA)


_NAMES = [x.split()[0] for x in SCHEMA.split(", ")]
_ARROW = pa.schema(list(zip(_NAMES, [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()], strict=True)))


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and benchmark item that it holds to at least ``coverage``.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; case and
    marks do not count.  Items without an id or with fewer than five words
    match nothing, as do null and empty texts.  Repeated rows are reported
    each, except that equal benchmark rows count once.  A benchmark that is
    too large for one block is compared block by block, each with all documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(
        "item_id is not null and text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for k in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        part = _find_items(texts, _Items(block.toArrow()), coverage)
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
