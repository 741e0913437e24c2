"""Places of document pieces in as few fixed-length sequences as possible.

Only the length of a piece matters for packing, so the packing is planned once
for the whole corpus from the number of pieces of each length, at most as many
numbers as a sequence has tokens.  Pieces longer than a third of a sequence can
share one only in pairs: each is matched with the longest other that still
fits.  Shorter pieces then fill the gaps, each in the smallest gap that holds
it.  The plan lists patterns of lengths and how many sequences follow each;
every piece finds its own place from its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.llm.stages import kept
from statframe.llm.tokens import END_OF_TEXT, encode, vocabulary_path
from statframe.llm.words import slices
from statframe.sources.tables import read_table

CAPACITY = 1024
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences) for the given number of pieces per length."""
    left = {size: n for size, n in counts.items() if n}
    gaps: dict[int, list[list]] = {}  # free room: [lengths, sequences]
    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large[-1]
        fits = bisect.bisect_right(large, capacity - size)
        if fits == len(large) and left[size] == 1:
            fits -= 1  # the last piece of its length cannot pair with itself
        other = large[fits - 1] if fits else None
        n = left[size] if other is None else left[size] // 2 if other == size else min(left[size], left[other])
        items = (size,) if other is None else (size, other)
        gaps.setdefault(capacity - sum(items), []).append([items, n])
        for x in items:
            left[x] -= n
        large = [x for x in large if left[x]]
    rooms = sorted(gaps)
    for size in sorted((x for x in left if left[x] and 3 * x <= capacity), reverse=True):
        while left[size]:
            at = bisect.bisect_left(rooms, size)
            if at == len(rooms):
                room, group = capacity, [(), left[size]]
            else:
                room = rooms[at]
                group = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            n = min(left[size], group[1])
            if n < group[1]:
                _open(gaps, rooms, room, [group[0], group[1] - n])
            _open(gaps, rooms, room - size, [(*group[0], size), n])
            left[size] -= n
    return [(items, n) for groups in gaps.values() for items, n in groups]


def _open(gaps: dict[int, list[list]], rooms: list[int], room: int, group: list) -> None:
    if room not in gaps:
        gaps[room] = []
        bisect.insort(rooms, room)
    gaps[room].append(group)


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """For each run of equal places: length, rank of its first piece, first sequence, offset; sorted."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for items, n in patterns:
        offset = 0
        for size in items:
            rows.append((size, taken.get(size, 0), sequence, offset))
            taken[size] = taken.get(size, 0) + n
            offset += size
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every document's ids; only the first piece of a cut document may be short.

    ``nth`` numbers the pieces of one length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            ids, offsets = encode(batch["text"], vocabulary)
            ids = np.insert(ids, offsets[1:], END_OF_TEXT).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            sizes = np.diff(offsets)
            many = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), many)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
            end = sizes[doc] - (many[doc] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            length = end - start
            order = np.argsort(length, kind="stable")
            sizes_of, first, n = np.unique(length[order], return_index=True, return_counts=True)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(first - seen[sizes_of], n)
            seen[sizes_of] += n
            begin = offsets[doc] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)).cast(pa.int64()), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(doc), task, np.int32)), pa.array(nth)],
                [x.split()[0] for x in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def place_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document (doc_id, text) with its sequence and its offset there.

    Sequences hold at most ``capacity`` ids without gaps.  A document is its
    ids and then the id 2, so a null or empty text is one id; repeated rows are
    placed each.  No rows in, no rows out; other columns are ignored.
    """
    pieces = kept(document_pieces(docs, vocabulary, capacity), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(plan(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            own = slots[np.searchsorted(begins, batch["length"].to_numpy() << 48 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(own[:, 2] + rank - own[:, 1]), pa.array(own[:, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def placed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return place_pieces(read_table(spark, folder, "documents"), vocabulary_path())
