"""Pairs of sets that may be alike, found by the rare shingles they share; no such pair is missed.

All shingles have one order in which common ones come last.  Of two sets that
share enough, the first shingle they have in common stands near the start of
both, so only sets that meet in such a shingle are compared.  Pages of one
template meet in their own parts, not in the template.  A bitmap of each set
then shows how much two sets differ at least, and rules out most of the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.stages import kept

BITS = 2048
MAX_COMMON = 1_000_000
#: Runs of one shingle up to this length are searched for partners at once; longer ones are first dealt out in blocks.
SHORT = 64
BLOCK = 2000
_POSTING = "token long, size int, place int, doc_id long, component long"


def common_shingles(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that occur most in ``counts`` (shingle, n), sorted, and the rank of each by n."""
    table = (counts.groupBy("shingle").agg(F.sum("n").alias("n")).where("n >= 3")
             .orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).toArrow())
    shingles = table["shingle"].to_numpy().view(np.uint64)
    rank = np.argsort(np.lexsort((shingles, table["n"].to_numpy()))) + 1
    order = np.argsort(shingles)
    return shingles[order], rank[order]


def first_shingles(own: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The first shingles of the sorted set ``own``, as many as a like set may need to meet it."""
    n = len(own)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], own), len(common[0]) - 1)
        own = own[np.argsort(np.where(common[0][at] == own, common[1][at], 0), kind="stable")]
    return own[:n + percent * n // -100 + 1] if n else own


def bitmap(own: np.ndarray) -> bytes:
    """For each of BITS kinds of shingles, whether ``own`` has an odd number of them."""
    odd = np.bincount((own >> np.uint64(8)).astype(np.int64) & (BITS - 1), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        held = batch["rare"].to_pylist()
        many = np.array([len(x) // 8 for x in held])
        ends = np.cumsum(many)
        columns = [np.repeat(batch[c].to_numpy(), many) for c in ("n_shingles", "doc_id", "component")]
        place = np.arange(ends[-1]) - np.repeat(ends - many, many)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.frombuffer(b"".join(held), np.int64)), pa.array(columns[0].astype(np.int32)),
             pa.array(place.astype(np.int32)), pa.array(columns[1]), pa.array(columns[2])],
            ["token", "size", "place", "doc_id", "component"])


def _runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The same sorted rows, cut only where ``keys`` change."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, bool)
        for key in keys:
            last &= batch[key].to_numpy() == batch[key][-1].as_py()
        cut = batch.num_rows - int(last.sum())
        if cut or held and any(held[-1][key][-1] != batch[key][0] for key in keys):
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _meetings(run: np.ndarray, rows: dict[str, np.ndarray], percent: int, most: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i, j of rows in one run that can be alike by size and place; rows of a run are sorted by size."""
    size, left, component = rows["size"].astype(np.int64), rows["size"] - rows["place"].astype(np.int64), rows["component"]
    i, k = np.arange(len(run)), 1
    while len(i) and (most is None or k <= most):
        i = i[i >= k]
        i = i[(run[i] == run[i - k]) & (100 * size[i - k] >= percent * size[i])]
        j = i - k
        fit = (component[i] != component[j]) & ((100 + percent) * np.minimum(left[i], left[j]) >= percent * (size[i] + size[j]))
        yield i[fit], j[fit]
        k += 1


def _met(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Postings that may have a partner, with the part in which to compare them.

    A long run is cut into blocks, and each two blocks are a part of their own.
    """
    for table in _runs(batches, "token"):
        rows = {name: table[name].to_numpy() for name in table.column_names}
        token = rows["token"]
        start = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        many = np.diff(start, append=len(token))
        mixed = np.minimum.reduceat(rows["component"], start) != np.maximum.reduceat(rows["component"], start)
        short = np.flatnonzero(np.repeat(mixed & (many <= SHORT), many))
        use = np.zeros(len(short), bool)
        for i, j in _meetings(token[short], {name: x[short] for name, x in rows.items()}, percent, SHORT):
            use[i] = use[j] = True
        at, part, side = [short[use]], [np.zeros(use.sum(), np.int64)], [np.zeros(use.sum(), np.int32)]
        for r in np.flatnonzero(mixed & (many > SHORT)):
            cuts = [*range(start[r], start[r] + many[r], BLOCK), start[r] + many[r]]
            for b in range(len(cuts) - 1):
                for a in range(b + 1):
                    if 100 * int(rows["size"][cuts[a + 1] - 1]) < percent * int(rows["size"][cuts[b]]):
                        continue
                    for block, s in ((a, 1), (b, 2)) if a < b else ((a, 0),):
                        at.append(np.arange(cuts[block], cuts[block + 1]))
                        part.append(np.full(len(at[-1]), b * (b + 1) // 2 + a))
                        side.append(np.full(len(at[-1]), s, np.int32))
            if sum(map(len, at)) > 100_000:
                yield _taken(rows, at, part, side)
                at, part, side = [], [], []
        if at:
            yield _taken(rows, at, part, side)


def _taken(rows: dict[str, np.ndarray], at: list[np.ndarray], part: list[np.ndarray], side: list[np.ndarray]) -> pa.RecordBatch:
    every = np.concatenate(at)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(x[every]) for x in rows.values()), pa.array(np.concatenate(part)), pa.array(np.concatenate(side))],
        [*rows, "part", "side"])


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose bitmaps do not rule them out."""
    for table in _runs(batches, "token", "part"):
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(-1, BITS // 64)
        rows = {name: table[name].to_numpy() for name in table.column_names if name != "bits"}
        size, side, doc = rows["size"].astype(np.int64), rows["side"], rows["doc_id"]
        new = (rows["token"][1:] != rows["token"][:-1]) | (rows["part"][1:] != rows["part"][:-1])
        pairs = [np.zeros((0, 2), np.int64)]
        for i, j in _meetings(np.cumsum(np.concatenate([[0], new])), rows, percent):
            cross = (side[i] == 0) | (side[i] != side[j])
            i, j = i[cross], j[cross]
            differ = np.bitwise_count(bits[i] ^ bits[j]).sum(1, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (size[i] + size[j])
            a, b = doc[i[near]], doc[j[near]]
            pairs.append(np.stack([np.maximum(a, b), np.minimum(a, b)], 1))
        found = np.unique(np.concatenate(pairs), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def pairs_between(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) with every pair of ``sets`` in different components that shares ``percent`` hundredths of its union.

    ``sets`` has doc_id, component, n_shingles, rare (``first_shingles``) and
    bits (``bitmap``).  Some of the pairs share less.
    """
    postings = sets.select("doc_id", "component", "n_shingles", "rare").mapInArrow(_postings, _POSTING)
    met = kept(postings.repartition("token").sortWithinPartitions("token", "size")
               .mapInArrow(lambda it: _met(it, percent), f"{_POSTING}, part long, side int"), "meetings")
    # The size tells apart the sets of an id that stands for several texts; equal sizes only add pairs.
    bits = sets.select("doc_id", F.col("n_shingles").cast("int").alias("size"), "bits")
    return (met.join(bits, ["doc_id", "size"]).repartition("token", "part").sortWithinPartitions("token", "part", "size")
            .select("token", "part", "side", "size", "place", "doc_id", "component", "bits")
            .mapInArrow(lambda it: _alike(it, percent), "a long, b long").distinct())
