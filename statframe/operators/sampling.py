"""Repeatable splits and class balancing by seeded content hashes.

``randomSplit`` and ``sampleBy`` depend on partitioning and give inexact
sizes.  Here every row is ordered by a seeded hash of its content, so the
result depends only on the data and the seed.  Splits find the hash up to which
rows are taken from a histogram and then compare each row with it in place.
Where rows must be ranked, identical ones are first collapsed into one row with
a copy count (a group of copies can be huge) and expanded back at the end in
chunks that spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators.common import attach_group_values
from statframe.operators.ranks import cumulative_weight, uniform_long_bounds

_CHUNK = 65536


def replicate(df: DataFrame, count: str, chunk: int = _CHUNK) -> DataFrame:
    """Repeat each row ``count`` times (rows with count <= 0 vanish).

    Rows with small counts expand in place; large counts are cut into chunks
    and spread with a hash exchange first, so one hot row never expands
    inside a single task.
    """
    cols = [c for c in df.columns if c != count]
    small = df.where(F.col(count).between(1, chunk)).select(
        *cols, F.explode(F.array_repeat(F.lit(0), F.col(count).cast("int"))).alias("_r")).drop("_r")
    big = df.where(F.col(count) > chunk)
    big = big.select(*cols, F.col(count),
                     F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / chunk).cast("long") - 1)).alias("_c"))
    big = big.withColumn("_len", F.least(F.lit(chunk), F.col(count) - F.col("_c") * chunk)).repartition(
        F.xxhash64(*[F.col(c) for c in cols], F.col("_c")))
    big = big.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_len").cast("int"))).alias("_r")).drop("_r")
    return small.unionByName(big)


def hash_ranked(df: DataFrame, seed: int, by: Sequence[str] = (), cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows with ``_copies`` and their rank range [_first, _cum] in seeded-hash order per group."""
    cols = list(cols if cols is not None else df.columns)
    c = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # JSON names the fields that are not null, so (null, 1) and (1, null) never tie.
    text = F.to_json(F.struct(*[F.col(x).alias(f"c{i}") for i, x in enumerate(cols)]))
    c = c.withColumn("_h1", F.xxhash64(F.lit(seed), text)).withColumn("_h2", F.hash(F.lit(seed), text))
    # The hash is uniform over the 64-bit integers, so even boundaries give even buckets
    # without a pass over the data; the second hash breaks (vanishingly rare) ties.
    r = cumulative_weight(c, ["_h1", "_h2"], "_copies", list(by), bounds=uniform_long_bounds(df.sparkSession))
    return r.withColumn("_first", F.col("_cum") - F.col("_copies") + 1).drop("_h1", "_h2")


def _split_copies(df: DataFrame, quota: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The first ``quota`` rows in hash order and the others, for rows of which most are copies."""
    r = hash_ranked(df, seed)
    take = F.least(F.greatest(F.lit(quota) - F.col("_first") + 1, F.lit(0)), F.col("_copies"))
    r = r.withColumn("_take", take).withColumn("_left", F.col("_copies") - F.col("_take")).checkpoint(eager=True)
    return tuple(replicate(r.select(*df.columns, F.col(n).alias("_times")), "_times") for n in ("_take", "_left"))


def take_by_quota(df: DataFrame, quotas: Callable[[dict], Mapping], seed: int = 42, label: str | None = None,
                  side: str = "side", taken: str = "test", rest: str = "train") -> DataFrame:
    """Every row with its ``side``: the first rows of each class in seeded-hash order are ``taken``, as many as its quota.

    ``quotas`` turns rows per class into quotas; without a ``label`` the only
    class is None.  Rows stay where they are.  A histogram of the hashes finds
    the range in which a class reaches its quota, the hashes in that range the
    last one taken, and every row is compared with it.  Only where equal rows
    straddle that point are these counted and dealt to both sides.  ``df`` is
    read several times, so it should be a table and not a long computation.
    """
    hashed = F.xxhash64(F.lit(seed), *df.columns)
    own = F.col(label) if label else F.lit(None).cast("string")
    rows = df.select(own.alias("label"), hashed.alias("hash"))
    ranges = rows.groupBy("label", F.shiftright("hash", 48).alias("part")).count().collect()
    totals: dict = {}
    for r in ranges:
        totals[r.label] = totals.get(r.label, 0) + r["count"]
    left = {k: min(n, totals[k]) for k, n in quotas(totals).items() if k in totals and n > 0}
    within = {}
    for r in sorted(ranges, key=lambda r: r.part):
        if r.label in left and r.label not in within:
            if r["count"] >= left[r.label]:
                within[r.label] = r.part
            else:
                left[r.label] -= r["count"]
    is_taken, straddling = F.lit(False), []
    for k, part in within.items():
        of_class = own.eqNullSafe(F.lit(k)) if label else F.lit(True)
        near = rows.where(F.col("label").eqNullSafe(F.lit(k)) & (F.shiftright("hash", 48) == part))
        for r in sorted(near.groupBy("hash").count().collect(), key=lambda r: r.hash):
            if r["count"] >= left[k]:
                break
            left[k] -= r["count"]
        is_taken = is_taken | (of_class & (hashed <= r.hash))
        if r["count"] > left[k]:
            straddling.append((of_class & (hashed == r.hash), left[k]))
    marked = df
    for these, _ in straddling:
        marked = marked.where(~these)
    marked = marked.withColumn(side, F.when(is_taken, taken).otherwise(rest))
    for these, quota in straddling:
        for part, name in zip(_split_copies(df.where(these), quota, seed), (taken, rest), strict=True):
            marked = marked.unionByName(part.withColumn(side, F.lit(name)))
    return marked


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, side: str = "side") -> DataFrame:
    """Every row once with ``side`` = 'test' or 'train'; exactly ceil(test_size * N) test rows."""
    return take_by_quota(df, lambda rows: {None: math.ceil(test_size * sum(rows.values()))}, seed, side=side)


def split_fast(df: DataFrame, test_size: float = 0.2, seed: int = 42, side: str = "side") -> DataFrame:
    """Seeded split without any shuffle: a row is test when its content hash falls
    below the test share.  Identical rows share a side; the test count is only
    approximately test_size * N."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return df.withColumn(side, F.when(u < test_size, F.lit("test")).otherwise(F.lit("train")))


def group_folds(df: DataFrame, by: Sequence[str], label: str, folds: int = 5, seed: int = 42, fold: str = "fold") -> DataFrame:
    """``df`` with a fold from 0 to ``folds`` - 1; rows equal in all columns ``by`` (nulls too) share it.

    Within each value of ``label``, one of these columns, the folds' numbers of
    different rows differ by at most one.
    """
    # JSON names the fields that are not null, so rows with nulls in other places never look alike.
    rows = df.withColumn("_group", F.to_json(F.struct(*by)))
    groups = rows.groupBy("_group", F.col(label).alias("_label")).agg(F.xxhash64(F.lit(seed), "_group").alias("_hash"))
    ranked = cumulative_weight(groups, ["_hash", "_group"], by=["_label"], bounds=uniform_long_bounds(df.sparkSession))
    numbers = ranked.select("_group", F.pmod(F.col("_cum") - 1, F.lit(folds)).cast("int").alias(fold))
    return attach_group_values(rows, numbers, ["_group"]).select(*df.columns, fold)


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class (NULL is a class); one row per class reaches the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_quotas(counts: Mapping, test_size: float) -> dict:
    """Largest-remainder test quotas: floor(share * n_c) each, then the remaining
    slots up to ceil(share * N) to the largest fractional parts (ties: smaller label)."""
    total = sum(counts.values())
    target = math.ceil(test_size * total)
    base = {k: math.floor(test_size * n) for k, n in counts.items()}
    left = target - sum(base.values())

    def order(k):
        frac = test_size * counts[k] - base[k]
        return (-frac, 0 if k is None else 1, k if k is not None else 0)

    for k in sorted(counts, key=order)[:max(left, 0)]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, label: str, test_size: float = 0.25, seed: int = 42,
                     side: str = "side") -> DataFrame:
    """Seeded split that keeps class shares (largest-remainder quotas per class)."""
    return take_by_quota(df, lambda rows: stratified_quotas(rows, test_size), seed, label=label, side=side)


def undersample(df: DataFrame, label: str, seed: int = 42) -> DataFrame:
    """Cut every class to the smallest class size, without replacement (NULL labels dropped)."""
    d = df.where(F.col(label).isNotNull())
    marked = take_by_quota(d, lambda rows: dict.fromkeys(rows, min(rows.values(), default=0)), seed, label=label, side="_side")
    return marked.where("_side = 'test'").drop("_side")


def oversample(df: DataFrame, label: str, seed: int = 42) -> DataFrame:
    """Keep every row and add copies of smaller-class rows, drawn with
    replacement by seed, until every class has the largest class size."""
    d = df.where(F.col(label).isNotNull())
    counts = class_counts(d, label)
    if not counts:
        return d
    big = max(counts.values())
    extra = None
    spark = d.sparkSession
    for k, n in sorted(counts.items()):
        need = big - n
        if need <= 0:
            continue
        cls = d.where(F.col(label) == F.lit(k))
        ranked = hash_ranked(cls, seed).checkpoint(eager=True)
        cols = cls.columns
        # One row per rank of the class: rank -> row content.
        per_rank = ranked.select(*cols, "_first", "_copies",
                                 F.explode(F.sequence(F.lit(0), F.ceil(F.col("_copies") / _CHUNK).cast("long") - 1))
                                 .alias("_c"))
        per_rank = per_rank.select(*cols, (F.col("_first") + F.col("_c") * _CHUNK).alias("_s"),
                                   F.least(F.lit(_CHUNK), F.col("_copies") - F.col("_c") * _CHUNK).alias("_l"))
        per_rank = per_rank.repartition("_s")
        per_rank = per_rank.select(*cols, F.explode(F.sequence(F.col("_s"), F.col("_s") + F.col("_l") - 1))
                                   .alias("_rank"))
        draws = spark.range(need).select(
            (F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col("id")), F.lit(n)) + 1).alias("_rank"))
        hits = draws.groupBy("_rank").agg(F.count(F.lit(1)).alias("_times"))
        picked = replicate(per_rank.join(hits, "_rank").select(*cols, "_times"), "_times")
        extra = picked if extra is None else extra.unionByName(picked)
    return d if extra is None else d.unionByName(extra)


def auto_balance(df: DataFrame, label: str, seed: int = 42, negative=0, positive=1):
    """Oversample when negatives are fewer than positives, undersample when more,
    else leave the table alone.  Returns (balanced rows, method)."""
    counts = class_counts(df.where(F.col(label).isNotNull()), label)
    z, o = counts.get(negative, 0), counts.get(positive, 0)
    if z < o:
        return oversample(df, label, seed), "oversample"
    if z > o:
        return undersample(df, label, seed), "undersample"
    return df, "none"


def class_weights(df: DataFrame, label: str, negative=0, positive=1) -> DataFrame:
    """Per class: rows, balanced weight n/(k n_class) and the boosting positive weight."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = counts.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("k"))
    n, k = tot.select("n").scalar(), tot.select("k").scalar()
    neg = counts.where(F.col(label) == negative).agg(F.max("rows")).scalar()
    pos = counts.where(F.col(label) == positive).agg(F.max("rows")).scalar()
    pw = F.when(F.col(label) == positive, F.try_divide(F.coalesce(neg, F.lit(0)).cast("double"), pos)).when(
        F.col(label) == negative, F.when(pos.isNotNull() & (pos > 0), F.lit(1.0)))
    return counts.select(label, F.col("rows").cast("long"), (n / (k * F.col("rows"))).alias("balanced_weight"),
                         pw.alias("pos_weight"))


def weight_column(df: DataFrame, label: str, mode: str = "balanced", name: str = "weight",
                  negative=0, positive=1) -> DataFrame:
    """Attach per-row weights: ``balanced`` n/(k n_class), or ``pos_weight`` for positives (1 otherwise)."""
    counts = class_counts(df.where(F.col(label).isNotNull()), label)
    n, k = sum(counts.values()), len(counts)
    if mode == "balanced":
        w = None
        for c, nc in counts.items():
            term = F.lit(n / (k * nc))
            w = F.when(F.col(label) == F.lit(c), term) if w is None else w.when(F.col(label) == F.lit(c), term)
        return df.withColumn(name, w.otherwise(F.lit(1.0)))
    ratio = counts.get(negative, 0) / counts[positive] if counts.get(positive) else 1.0
    return df.withColumn(name, F.when(F.col(label) == positive, F.lit(ratio)).otherwise(F.lit(1.0)))
