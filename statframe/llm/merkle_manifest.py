"""A manifest of hash trees over documents: one root digest vouches for every row.

Each group of rows (a language, say) has a tree whose leaves are the digests of
its rows in order of their ids, and the groups' roots are the leaves of one
more tree.  Every run of eight nodes is hashed to their parent.  With the
digests beside its path to the root, a row can be checked alone.

Trees are built in blocks of 512 aligned leaves.  A block keeps each level as
one string of digests, so parents are hashes of substrings of fixed width, and
what a row needs to reach the top of its block are the substrings beside its
own.  The tops of all blocks are the leaves of the next, 512 times smaller
round, so no tree is ever held by one task.

Everything here is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.llm.stages import kept

ARITY = 8
ROUNDS = 3
BLOCK = ARITY**ROUNDS
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: binary, after: binary>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of all fields: each is its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``at``, the number of a row (from 0) among its ``group`` in the given order, and the group's size ``n``.

    Rows are sorted over all tasks and written with the number that their task
    gave them; what each task holds of a group then tells where it begins there.
    """
    sorted_rows = kept(rows.orderBy(group, *order).withColumn("_row", F.monotonically_increasing_id()), "sorted")
    own, task = sorted_rows.withColumn("_task", F.shiftright("_row", 33)), Window.partitionBy(group)
    parts = own.groupBy(group, "_task").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_n").over(task.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col(group).alias("_group"), F.col("_task").alias("_part"), (before - F.col("_first")).alias("_shift"), F.sum("_n").over(task).alias("n"))
    both = own.join(parts, (F.col("_task") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
    return both.withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_group", "_part", "_shift")


def _parents(level: str) -> str:
    """SQL for the next level of a level's string."""
    run = ARITY * HEX
    return f"""cast(array_join(transform(sequence(0, (length({level}) - 1) div {run}),
        i -> sha2(substring({level}, i * {run} + 1, {run}), 256)), '') as binary)"""


def _beside(level: str, place: str) -> str:
    """SQL for the digests before and after a node in its run of eight, given its place in the level."""
    begin, inner = f"({place} div {ARITY}) * {ARITY * HEX}", f"({place} % {ARITY}) * {HEX}"
    return (f"named_struct('before', substring({level}, {begin} + 1, {inner}), "
            f"'after', substring({level}, {begin} + {inner} + {HEX + 1}, {(ARITY - 1) * HEX} - {inner}))")


def climb(nodes: DataFrame, group: str) -> DataFrame:
    """``nodes`` (group, at, n, digest and more columns) with the ``top`` of their group's tree and the ``path`` there.

    ``path`` holds, level by level, the digests before and after a node's
    ancestor in its run.  A group of one node is its own top.
    """
    others = [c for c in nodes.columns if c not in (group, "at", "n", "digest")]
    member = F.struct(F.expr(f"cast(at % {BLOCK} as int)").alias("place"), "digest", F.struct(F.lit(0).alias("_"), *others).alias("row"))
    blocks = nodes.groupBy(group, F.expr(f"at div {BLOCK}").alias("block"), "n").agg(F.array_sort(F.collect_list(member)).alias("members"))
    blocks = blocks.withColumn("level0", F.expr("cast(array_join(transform(members, m -> m.digest), '') as binary)"))
    for k in range(ROUNDS):
        # A tree of several blocks climbs every one of them whole; a single block ends where one node is left.
        blocks = blocks.withColumn(f"level{k + 1}", F.expr(f"case when n > {BLOCK} or length(level{k}) > {HEX} then {_parents(f'level{k}')} end"))
    top = F.coalesce(*[F.col(f"level{k}") for k in range(ROUNDS, -1, -1)]).cast("string")
    blocks = kept(blocks.withColumn("top", top), "blocks")
    if blocks.where(f"n > {BLOCK}").isEmpty():
        blocks = blocks.withColumn("above", F.expr(f"cast(array() as {_PATH})"))
    else:
        tops = blocks.select(group, F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).cast("long").alias("n"), F.col("top").alias("digest"))
        above = climb(tops, group).select(F.col(group).alias("_group"), F.col("at").alias("_block"), F.col("top").alias("_top"), F.col("path").alias("above"))
        same = (F.col("block") == F.col("_block")) & F.col(group).eqNullSafe(F.col("_group"))
        blocks = blocks.drop("top").join(above, same).withColumnRenamed("_top", "top")
    steps = ", ".join(f"case when level{k + 1} is not null then {_beside(f'level{k}', f'(m.place div {ARITY**k})')} end" for k in range(ROUNDS))
    path = F.expr(f"concat(filter(array({steps}), s -> s is not null), above)")
    each = blocks.withColumn("m", F.explode("members")).withColumn("path", path)
    return each.select(group, (F.col("block") * BLOCK + F.col("m.place")).alias("at"), "n", "m.digest", *[F.col(f"m.row.{c}").alias(c) for c in others], "top", "path")


def manifest(docs: DataFrame, *keep: str, fields: tuple[str, ...] = FIELDS, order: str = "doc_id", group: str = "lang") -> DataFrame:
    """``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``path`` for every row of ``docs``.

    ``leaf`` is the digest of ``fields``; ``path`` leads over the group's
    subroot to the root.  Groups come in binary order, null first.  Rows
    without an ``order`` value come first; rows that share one follow their
    digests, so repeated rows have a place each.  No rows in, no rows out.
    """
    rows = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), F.col(group).cast("string").alias("lang"), F.col(order).alias("id"), leaf_digest(*fields).alias("digest"))
    # Written before they are sorted: a distributed sort reads its rows twice, and these come from whole texts.
    leaves = climb(numbered(kept(rows, "leaves"), "lang", "id", "digest"), "lang")
    subroots = leaves.where("at = 0").select(F.lit(0).alias("all"), "lang", F.col("top").alias("digest"))
    roots = climb(numbered(subroots, "all", "lang"), "all").select(F.col("lang").alias("_lang"), F.col("top").alias("root"), F.col("path").alias("above"))
    both = leaves.join(roots, F.col("lang").eqNullSafe(F.col("_lang")))
    return both.select(*[F.col(f"row.{c}").alias(c) for c in keep], F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
                       F.concat("path", "above").alias("path"))


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.expr(f"cast(aggregate({path}, cast({leaf} as binary), (node, s) -> cast(sha2(concat(s.before, node, s.after), 256) as binary)) as string)")


def check_received(docs: DataFrame, received: str) -> DataFrame:
    """Checks every row of ``docs`` with its text as it was ``received`` against the manifest of the original texts.

    Returns doc_id, leaf, subroot, root, the digest of the row's proof
    (``proof_sha256``), the root that the received text leads to
    (``folded_root``), and whether that is the true one (``verified``).
    """
    fields = [F.col(received) if x == "text" else x for x in FIELDS]
    both = manifest(docs.withColumn("_received", leaf_digest(*fields)), "doc_id", "_received")
    proof = F.sha2(F.expr("array_join(transform(path, s -> cast(concat(s.before, s.after) as string)), '')"), 256)
    return both.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded("_received").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
