"""Openings that conversations share, as a prefix tree with what storing each once would save.

Conversations are taken in shards of neighbouring ids.  A shard's index holds
one bitmap for each (position, turn), with a bit for every conversation that
has this turn there, and one for those that end there.  The tree is walked
depth first: a node's members intersected with the bitmaps of the next position
are its children, the number of bits their size.  Nodes of all shards with the
same turns are then the same node.  Its smallest member belongs to one shard
only, which counts it there, so sums over subtrees add up over shards.

An opening that most conversations share costs each shard one node, and no task
holds more than a shard.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.stages import kept

#: A shard is full at so many conversations or turns; a conversation is never cut.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 100_000

NODES = ("shard long, at int, parent int, size int, node binary, depth long, chars long, first_id long, "
         "members long, ended long, ends string")
PARTS = ("conv_id long, depth long, shard long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends string")
TREE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


class _Shard:
    """Conversations of a shard: ids in ascending order, and the digest and length of each turn."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.turns: list[list[bytes]] = []
        self.chars: list[list[int]] = []

    def bitmaps(self) -> dict[tuple[int, bytes | None], int]:
        """Conversations by (position, turn), each a bit; those that end at a position by (position, None)."""
        index: dict[tuple[int, bytes | None], int] = defaultdict(int)
        for k, turns in enumerate(self.turns):
            for at, turn in enumerate([*turns, None]):
                index[at, turn] |= 1 << k
        return index

    def nodes(self) -> Iterator[list]:
        """The tree's nodes, parents first and each followed by its subtree; see NODES."""
        index, rows = self.bitmaps(), []
        stack = [(-1, 0, b"", 0, (1 << len(self.ids)) - 1)]
        while stack:
            parent, depth, node, chars, members = stack.pop()
            ended = members & index.get((depth, None), 0)
            rows.append([self.ids[0], len(rows), parent, 1, node, depth, chars, self.ids[_lowest(members)], members.bit_count(),
                         ended.bit_count(), ",".join(str(self.ids[k]) for k in _bits(ended))])
            going, at = members ^ ended, len(rows) - 1
            while going:
                one = _lowest(going)
                turn = self.turns[one][depth]
                child = going & index[depth, turn]
                going ^= child
                stack.append((at, depth + 1, hashlib.sha256(node + turn).digest()[:16], self.chars[one][depth], child))
        for row in reversed(rows[1:]):
            rows[row[2]][3] += row[3]
        return rows


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shards(batches: Iterator[pa.RecordBatch], conversations: int) -> Iterator[_Shard]:
    """Shards of conversations that arrive in order; a row without a digest only names its conversation."""
    shard, held = _Shard(), 0
    for batch in batches:
        for conv, turn, chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "chars")), strict=True):
            if not shard.ids or shard.ids[-1] != conv:
                if len(shard.ids) >= conversations or held >= SHARD_TURNS:
                    yield shard
                    shard, held = _Shard(), 0
                shard.ids.append(conv)
                shard.turns.append([])
                shard.chars.append([])
            if turn is not None:
                shard.turns[-1].append(turn)
                shard.chars[-1].append(chars)
                held += 1
    if shard.ids:
        yield shard


def _shard_sums(table: pa.Table) -> pa.Table:
    """What a shard adds to each of its nodes; a node counts where its smallest member is."""
    table = table.sort_by("at")
    col = {name: table[name].to_numpy() for name in ("parent", "size", "chars", "first_id", "conv_id", "n_convs", "n_ended")}
    own = (col["first_id"] == col["conv_id"]).astype(np.int64)
    up = col["parent"][1:]
    children = np.zeros(len(own), np.int64)
    np.add.at(children, up, own[1:])

    def below(values: np.ndarray) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(values)])
        return pa.array(sums[np.arange(len(own)) + col["size"]] - sums[:-1])

    parents = pa.array([None, *col["conv_id"][up].tolist()], pa.int64())
    return pa.Table.from_arrays(
        [table["conv_id"], table["depth"], table["shard"], parents, table["n_convs"], pa.array(children),
         below(own * (col["n_convs"] == col["n_ended"])), below(own * (col["n_convs"] - 1) * col["chars"]), table["ends"]], _names(PARTS))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from their shards' parts, which arrive in order; the list of ends is hashed as it passes."""
    key, sums, digest, begun = None, [], None, False
    schema = pa.schema([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in _names(TREE)])

    def whole() -> tuple:
        return (*key, *sums, digest.hexdigest())

    for batch in batches:
        out = []
        for conv, depth, _, parent, n, children, leaves, saved, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (conv, depth):
                if key:
                    out.append(whole())
                key, sums, digest, begun = (conv, depth), [parent, n, 0, 0, 0], hashlib.sha256(), False
            sums[2:] = sums[2] + children, sums[3] + leaves, sums[4] + saved
            if ends:
                digest.update((("," if begun else "") + ends).encode())
                begun = True
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)
    if key:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, whole(), strict=True))], schema)


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD_CONVERSATIONS) -> DataFrame:
    """The prefix tree of all conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for the conversations (members) that begin with the same
    turns.  It has the smallest member's conv_id, which with the depth is its
    key, the same of its parent (null for the root), the numbers of members, of
    children and of childless nodes in its subtree, and the digest of the ids
    that end there (ascending, joined by commas).  ``saved_tokens`` counts the
    characters saved in its subtree if the last turn of each node is stored once.

    Turns are taken in order, null first; those with equal numbers follow their
    digests.  Null roles and texts are empty.  Rows without a conv_id belong to
    no conversation and are left out.  ``conversations`` may name more ids;
    those without turns end at the root.  No rows in, no rows out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), digest.alias("digest"),
                        F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    rows = kept(rows.where("conv_id is not null"), "turns").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
        fields = [(name, types[kind]) for name, kind in map(str.split, NODES.split(", "))]
        for part in _shards(batches, shard):
            columns = zip(*part.nodes(), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])

    nodes = kept(rows.mapInArrow(walk, NODES), "shard-nodes")
    whole = nodes.groupBy("node").agg(F.min("first_id").alias("conv_id"), F.sum("members").alias("n_convs"), F.sum("ended").alias("n_ended"))
    parts = nodes.join(whole, "node").groupBy("shard").applyInArrow(_shard_sums, PARTS)
    return parts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard").mapInArrow(_merged, TREE)
