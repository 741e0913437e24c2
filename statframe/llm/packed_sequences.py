"""Training sequences of token ids, packed by best fit decreasing.

Each task encodes its documents, cuts those longer than a sequence without
loss, and packs the pieces of about ``BLOCK_SEQUENCES`` sequences at a time:
pieces go from the longest to the shortest, each into the fullest sequence that
still has room.  A segment tree over the free room finds it in logarithmic time.
Nothing is shuffled, and a lost task is simply run again; each block leaves at
most its last few sequences short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from statframe.llm.tokens import END_OF_TEXT, encode, vocabulary_path
from statframe.llm.words import slices
from statframe.sources.tables import read_table

BLOCK_SEQUENCES = 2048
SCHEMA = ("sequence_id long, n_tokens int, input_ids array<int>, cu_seqlens array<int>, position_ids array<int>, "
          "doc_ids array<long>, doc_starts array<long>")


class RoomTree:
    """How many open sequences have each amount of free room; finds the least room that is enough."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        at = self.leaves + room
        while at:
            self.count[at] += n
            at >>= 1

    def least(self, room: int) -> int:
        """The smallest free room of at least ``room``, or -1."""
        at = self.leaves + room
        while not self.count[at]:
            while at & 1:  # a right child: what follows begins above
                at >>= 1
            if not at:
                return -1
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of the pieces of each sequence; every length is 1 to ``capacity``."""
    tree, open_by_room, packed = RoomTree(capacity), {}, []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        room = tree.least(size)
        if room < 0:
            room, own = capacity, len(packed)
            packed.append([])
        else:
            own = open_by_room[room].pop()
            tree.add(room, -1)
        packed[own].append(piece)
        if room > size:
            open_by_room.setdefault(room - size, []).append(own)
            tree.add(room - size, 1)
    return packed


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """All documents (doc_id, text) as sequences of at most ``capacity`` ids.

    ``input_ids`` is a row of the id matrix without padding; ``cu_seqlens``
    are the cumulative segment lengths from 0 to ``n_tokens``;
    ``position_ids`` restart at 0 with each segment.  ``doc_ids`` and
    ``doc_starts`` say which document each segment belongs to and how many of
    its ids come before, so documents can be put together again.  Each
    document ends with the id 2; a null or empty text is that id alone.
    Repeated rows are packed each; other columns are ignored.
    """

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        held: list[tuple] = []
        total = 0
        for batch in slices(batches):
            ids, offsets = encode(batch["text"], vocabulary)
            ids = np.insert(ids, offsets[1:], END_OF_TEXT)
            offsets = offsets + np.arange(len(offsets))
            held.append((ids, *_pieces(offsets, batch["doc_id"].to_pylist(), capacity)))
            total += len(ids)
            if total >= BLOCK_SEQUENCES * capacity:
                out = _packed(held, capacity, first)
                first, held, total = first + out.num_rows, [], 0
                yield out
        if held:
            yield _packed(held, capacity, first)

    return docs.select("doc_id", "text").mapInArrow(sequences, SCHEMA)


def _pieces(offsets: np.ndarray, doc_ids: list, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, length, document and place in the document of each piece."""
    sizes = np.diff(offsets)
    many = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), many)
    place = (np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)) * capacity
    return offsets[doc] + place, np.minimum(sizes[doc] - place, capacity), np.array(doc_ids, object)[doc], place


def _packed(held: list[tuple], capacity: int, first: int) -> pa.RecordBatch:
    shift = np.cumsum([0] + [len(x[0]) for x in held[:-1]])
    ids = np.concatenate([x[0] for x in held])
    begin = np.concatenate([x[1] + s for x, s in zip(held, shift, strict=True)])
    length, doc, place = (np.concatenate([x[k] for x in held]) for k in (2, 3, 4))
    packed = best_fit_decreasing(length, capacity)
    order = np.array([piece for own in packed for piece in own])
    many = np.array([len(own) for own in packed])
    size = length[order]
    ends = np.cumsum(size)
    position = np.arange(ends[-1], dtype=np.int32) - np.repeat(ends - size, size).astype(np.int32)
    row_ends = ends[np.cumsum(many) - 1]
    row_begin = np.concatenate([[0], row_ends[:-1]])
    rows = pa.array(np.concatenate([[0], row_ends]).astype(np.int32))
    segments = pa.array(np.concatenate([[0], np.cumsum(many)]).astype(np.int32))
    until = np.insert(ends - np.repeat(row_begin, many), np.cumsum(many) - many, 0)
    bounds = pa.array(np.concatenate([[0], np.cumsum(many + 1)]).astype(np.int32))
    taken = ids[np.repeat(begin[order], size) + position].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(first + np.arange(len(packed))), pa.array((row_ends - row_begin).astype(np.int32)),
         pa.ListArray.from_arrays(rows, pa.array(taken)),
         pa.ListArray.from_arrays(bounds, pa.array(until.astype(np.int32))),
         pa.ListArray.from_arrays(rows, pa.array(position)),
         pa.ListArray.from_arrays(segments, pa.array(doc[order].tolist(), pa.int64())),
         pa.ListArray.from_arrays(segments, pa.array(place[order]))],
        ["sequence_id", "n_tokens", "input_ids", "cu_seqlens", "position_ids", "doc_ids", "doc_starts"])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed sequences of up to 2048 token ids."""
    return pack(read_table(spark, folder, "documents"), vocabulary_path())
