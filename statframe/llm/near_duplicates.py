"""Groups of near-duplicate documents, found with a forest of sorted MinHash signatures.

Every document becomes the set of its distinct five-word shingles and a MinHash
signature of that set.  A tree of the forest sorts all signatures by its own
order of their positions; documents with much in common then stand next to
each other, because they share a long prefix.  Candidates are the neighbours
with the longest common prefix.  Where a region of equal prefixes holds more
documents than the window of neighbours, it is cut at greater and greater
depth, and each region's members also meet its most typical documents: in a
family of thousands of copies, a heavily edited one is linked to the family
through those, not through other edited copies.  Links are confirmed on the
full shingle sets, and linked documents form components.

The forest finds most links, but not all: among thousands of pages from one
template, a pair that is only a little more alike than the rest stands apart in
every order.  Documents of different components are therefore also compared
wherever they share rare shingles, which misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.components import connected_components
from statframe.llm.rare_shingles import bitmap, common_shingles, first_shingles, pairs_between
from statframe.llm.stages import kept, only_keys
from statframe.llm.words import Words, mix, powers, slices, span_hashes, split_words
from statframe.sources.tables import read_table

SHINGLE_WORDS = 5
HASHES = 128
TREES = 8
NEIGHBOURS = 3
HUBS = 2
#: A signature of 128 values puts a pair of similarity 0.85 above this with probability 0.999.
SLACK = 0.1
_SET_BYTES = 5
#: One text in so many is searched for common shingles.
SAMPLE = 16


def shingles(words: Words) -> np.ndarray:
    """Hash of the shingle that begins at each word (only those within one document mean anything)."""
    steps = powers(0xD6E8FEB86659FD93, SHINGLE_WORDS)
    h, n = words.hashes, len(words.hashes) - SHINGLE_WORDS + 1
    return mix(sum(h[k:n + k] * steps[k] for k in range(SHINGLE_WORDS))) if n > 0 else h[:0]


def _shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each document; a text of one to four words is one shingle."""
    every = shingles(words)
    whole = span_hashes(words.hashes, words.first[:-1], words.first[1:])
    for d, (lo, hi) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        n = hi - lo
        yield np.unique(every[lo:hi - SHINGLE_WORDS + 1]) if n >= SHINGLE_WORDS else whole[d:d + (n > 0)]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles and the number of texts in a slice that hold them."""
    for batch in slices(batches):
        every = [np.zeros(0, np.uint64), *_shingle_sets(split_words(batch["text"], lower=True))]
        own, n = np.unique(np.concatenate(every), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n.astype(np.int64))], ["shingle", "n"])


def _signatures(batches: Iterator[pa.RecordBatch], common: tuple[np.ndarray, np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    draws = np.random.default_rng(20).integers(0, 1 << 32, (2, HASHES), np.uint64).astype(np.uint32)
    by, plus = draws[0] | np.uint32(1), draws[1]
    for batch in slices(batches):
        words = split_words(batch["text"], lower=True)
        sizes, signed, rare, bits = [], [], [], []
        for own in _shingle_sets(words):
            low = (own >> np.uint64(32)).astype(np.uint32)
            least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
            for at in range(0, len(low), 512):
                np.minimum(least, (low[at:at + 512, None] * by + plus).min(0), out=least)
            sizes.append(len(own))
            rare.append(first_shingles(own, common, percent).tobytes())
            bits.append(bitmap(own))
            signed.append((mix(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8).tobytes())
        text_hash = span_hashes(words.hashes, words.first[:-1], words.first[1:])
        check = span_hashes(words.hashes * np.uint64(0xD6E8FEB86659FD93) ^ np.uint64(0x5851F42D4C957F2D),
                            words.first[:-1], words.first[1:])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(text_hash.view(np.int64)),
             pa.array(check.view(np.int64)), pa.array(signed, pa.binary()), pa.array(rare, pa.binary()), pa.array(bits, pa.binary())],
            ["doc_id", "n_shingles", "text_hash", "text_check", "signature", "rare", "bits"])


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tree with the signature in that tree's order."""
    orders = [np.random.default_rng(100 + t).permutation(HASHES) for t in range(TREES)]
    for batch in batches:
        if not batch.num_rows:
            continue
        signed = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        for t, order in enumerate(orders):
            rows = np.ascontiguousarray(signed[:, order]).view(f"V{HASHES}").ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), t, np.int32)), pa.array([bytes(x) for x in rows], pa.binary()), batch["doc_id"]],
                ["tree", "branch", "doc_id"])


def _neighbours(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs of likely links among sorted branches."""
    need = int(np.ceil(HASHES * least))
    tail_rows, tail_ids, tail_tree = np.zeros((0, HASHES), np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int32)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.frombuffer(b"".join(batch["branch"].to_pylist()), np.uint8).reshape(-1, HASHES)
        rows = np.concatenate([tail_rows, rows])
        ids = np.concatenate([tail_ids, batch["doc_id"].to_numpy()])
        tree = np.concatenate([tail_tree, batch["tree"].to_numpy()])
        pairs = []

        def meet(i: np.ndarray, j: np.ndarray, rows=rows, ids=ids, tree=tree, pairs=pairs) -> None:
            alike = (rows[i] == rows[j]).sum(1)
            near = (alike >= need) & (tree[i] == tree[j]) & (ids[i] != ids[j])
            a, b = ids[i[near]], ids[j[near]]
            pairs.append(np.stack([np.maximum(a, b), np.minimum(a, b)], 1))

        every = np.arange(len(rows))
        for k in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
            meet(every[k:], every[:-k])
        for lo, hi in _crowded(rows, tree):
            typical = np.bincount((np.arange(HASHES) * 256 + rows[lo:hi]).ravel(), minlength=HASHES * 256)
            agree = (rows[lo:hi] == typical.reshape(HASHES, 256).argmax(1)).sum(1)
            for hub in np.lexsort((ids[lo:hi], -agree))[:HUBS]:
                meet(every[lo:hi], np.full(hi - lo, lo + hub))
        tail_rows, tail_ids, tail_tree = rows[-NEIGHBOURS:], ids[-NEIGHBOURS:], tree[-NEIGHBOURS:]
        found = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _crowded(rows: np.ndarray, tree: np.ndarray) -> Iterator[tuple[int, int]]:
    """Regions of equal prefixes with more rows than the window, at each depth that still has such."""
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), HASHES)
    shared[tree[1:] != tree[:-1]] = 0
    depth, last = 2, None
    while depth <= HASHES:
        cuts = np.concatenate([[0], np.flatnonzero(shared < depth) + 1, [len(rows)]])
        large = [(int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > NEIGHBOURS + 1]
        if not large:
            return
        yield from (x for x in large if last is None or x not in last)
        depth, last = depth * 2, set(large)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        packed = [np.unique(own >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :_SET_BYTES].tobytes()
                  for own in _shingle_sets(split_words(batch["text"], lower=True))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "own"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    def unpacked(x: pa.Scalar) -> np.ndarray:
        narrow = np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, _SET_BYTES)
        return np.pad(narrow, ((0, 0), (0, 8 - _SET_BYTES))).view(np.uint64).ravel()

    for batch in batches:
        linked = []
        for x, y in zip(batch["one"], batch["other"], strict=True):
            both = np.sort(np.concatenate([unpacked(x), unpacked(y)]))
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets share enough."""
    ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # An id that repeats with other texts has several sets, and a link of any of them is a link.
    sets = kept(only_keys(docs.select(F.col("doc_id").cast("long"), "text"), ends, "doc_id")
                .withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"])
                .mapInArrow(_sets, "doc_id long, own binary"), "sets")
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("own").alias("one")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("own").alias("other")), "b")
            .mapInArrow(lambda it: _confirmed(it, percent), "b long, a long"))


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when they share at least ``percent`` hundredths of
    the union of their shingles; ``component_id`` is the smallest doc_id that
    links lead to, and ``kept`` marks that document.  Letters A-Z count as
    lower case.  Equal texts form one node, so a heap of copies costs one
    comparison.  Texts without a word (null, empty, blank) have no shingles
    and stand alone.  Repeated rows keep one result each; where a doc_id
    repeats with other texts, the links of each text count for it.  A row without doc_id is linked with
    nothing, has no component and is kept.  Other columns are ignored.
    """
    common = common_shingles(docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
                             .mapInArrow(_counts, "shingle long, n long"))
    signed = kept(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda it: _signatures(it, common, percent),
        "doc_id long, n_shingles long, text_hash long, text_check long, signature binary, rare binary, bits binary"), "signatures")
    text = ["text_hash", "text_check"]
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    copies = kept(usable.groupBy(*text).agg(F.min("doc_id").alias("first_id")), "copies")
    heads = usable.join(copies.select(F.col("first_id").alias("doc_id"), *text), ["doc_id", *text])
    branches = (heads.dropDuplicates(["doc_id", *text]).select("doc_id", "signature")
                .mapInArrow(_trees, "tree int, branch binary, doc_id long"))
    least = percent / 100 - SLACK
    pairs = kept(branches.repartitionByRange("tree", "branch").sortWithinPartitions("tree", "branch")
                 .mapInArrow(lambda it: _neighbours(it, least), "a long, b long").distinct(), "pairs")

    groups = kept(connected_components(_links(docs, pairs, percent)), "groups")
    sets = (heads.dropDuplicates(["doc_id", *text]).select("doc_id", "n_shingles", "rare", "bits")
            .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    between = kept(pairs_between(sets, percent), "pairs")
    more = kept(_links(docs, between, percent), "links")
    if not more.isEmpty():
        groups = connected_components(more.select("a", "b").union(groups))
    named = copies.join(groups, F.col("first_id") == F.col("id"), "left").select(
        *text, F.coalesce("component", "first_id").alias("component"))
    out = signed.select("doc_id", "n_shingles", *text).join(named, text, "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    own = F.when(F.col("doc_id").isNotNull(), own)
    return out.select("doc_id", "n_shingles", own.alias("component_id"),
                      F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: links at a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
