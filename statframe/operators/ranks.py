"""Distributed global ranks without a single-partition window.

A window ordered over a whole column runs in one task.  Instead, ordering
values are cut into buckets at approximate quantile boundaries (a short list
that reaches the driver), each bucket is ranked by a window partitioned on
the bucket, and bucket offsets come from a table with one row per bucket.
Every rank helper works on *weighted* rows, so hot values are collapsed to a
single row with a count before anything is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _shuffle_partitions(spark) -> int:
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        return 200


def _bucket_count(spark) -> int:
    return max(8, min(1024, 2 * _shuffle_partitions(spark)))


def _count_le(v: Column, bounds: list, base: int = 0) -> Column:
    """Number of boundaries <= v, as a balanced tree of comparisons (depth log2 B)."""
    if not bounds:
        return F.lit(base)
    mid = len(bounds) // 2
    return F.when(v < F.lit(bounds[mid]), _count_le(v, bounds[:mid], base)).otherwise(
        _count_le(v, bounds[mid + 1:], base + mid + 1)
    )


def uniform_long_bounds(spark, buckets: int | None = None) -> list[int]:
    """Evenly spaced boundaries over the 64-bit integers, for ordering by a uniform hash."""
    b = buckets or _bucket_count(spark)
    step = (1 << 64) // b
    return [-(1 << 63) + i * step for i in range(1, b)]


def bucket_bounds(df: DataFrame, col: str, buckets: int | None = None) -> list:
    """Sorted distinct approximate quantile boundaries of ``col`` (at most buckets-1)."""
    b = buckets or _bucket_count(df.sparkSession)
    if b <= 1:
        return []
    probs = [i / b for i in range(1, b)]
    row = df.agg(F.percentile_approx(F.col(col), probs, 10 * b).alias("b")).first()
    vals = row["b"] if row is not None and row["b"] is not None else []
    return sorted({v for v in vals if v is not None})


def cumulative_weight(
    df: DataFrame,
    order_cols: Sequence[str],
    weight: str | None = None,
    by: Sequence[str] = (),
    buckets: int | None = None,
    bounds: list | None = None,
) -> DataFrame:
    """Add ``_cum`` (inclusive running sum of ``weight`` in ``order_cols`` order
    within each ``by`` group) and ``_gtot`` (the group's total weight).

    Rows should be unique in (by, order_cols); ties would get an arbitrary order.
    ``bounds`` may give the bucket boundaries on the first order column when
    its distribution is known in advance (a uniform hash, say), which saves
    the pass that estimates them.
    """
    by = list(by)
    w = F.col(weight) if weight else F.lit(1).cast("long")
    if bounds is None:
        bounds = bucket_bounds(df, order_cols[0], buckets)
    d = df.withColumn("_bkt", _count_le(F.col(order_cols[0]), bounds))
    tot = d.groupBy(*by, "_bkt").agg(F.sum(w).alias("_btot"))
    prev = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offs = tot.select(
        *by,
        "_bkt",
        F.coalesce(F.sum("_btot").over(prev), F.lit(0)).alias("_boff"),
        F.sum("_btot").over(whole).alias("_gtot"),
    )
    if not by:
        # One row per bucket: a proven bound, so broadcasting is safe.
        offs = F.broadcast(offs)
    run = Window.partitionBy(*by, "_bkt").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_run", F.sum(w).over(run))
    if by:
        # NULL group keys are real groups, so match them null-safely.
        o = offs.select(*[F.col(b).alias(f"_o_{b}") for b in by], "_bkt", "_boff", "_gtot")
        cond = d["_bkt"] == o["_bkt"]
        for b in by:
            cond = cond & d[b].eqNullSafe(o[f"_o_{b}"])
        d = d.join(o, cond, "inner").drop(o["_bkt"]).drop(*[f"_o_{b}" for b in by])
    else:
        d = d.join(offs, on=["_bkt"], how="inner")
    return d.withColumn("_cum", F.col("_boff") + F.col("_run")).drop("_bkt", "_boff", "_run")


def global_rank(df: DataFrame, col: str, by: Sequence[str] = (), buckets: int | None = None,
                weight: str | None = None) -> DataFrame:
    """Per distinct non-null value of ``col`` (within ``by`` groups): occurrence
    count ``n``, ``first_rank``, ``last_rank``, ``midrank`` and ``ecdf``
    (last_rank / group size).  Ranks are 1-based and ascending.  A row counts
    ``weight`` times when that column is given.
    """
    by = list(by)
    times = F.sum(weight) if weight else F.count(F.lit(1))
    vc = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(times.alias("n"))
    r = cumulative_weight(vc, [col], "n", by, buckets)
    return r.select(
        *by,
        col,
        "n",
        (F.col("_cum") - F.col("n") + 1).alias("first_rank"),
        F.col("_cum").alias("last_rank"),
        ((2 * F.col("_cum") - F.col("n") + 1) / 2.0).alias("midrank"),
        (F.col("_cum") / F.col("_gtot")).alias("ecdf"),
        F.col("_gtot").alias("group_n"),
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Quantiles interpolated linearly at position (n-1)q, computed from global
    ranks, so no task ever holds all values of a group.  One row per group with
    ``n`` and one column per name in ``names``."""
    return ranked_quantiles(global_rank(df, value, by), value, probs, names, by)


def ranked_quantiles(r: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                     by: Sequence[str] = ()) -> DataFrame:
    """``exact_quantiles`` from a rank table that is already there."""
    by = list(by)
    n = F.col("group_n")
    aggs = [F.max("group_n").alias("n")]
    for q, name in zip(probs, names):
        pos = (n - 1) * float(q)
        k = F.floor(pos) + 1  # 1-based rank of the lower neighbour
        k2 = F.least(k + 1, n)
        lo = F.max(F.when((F.col("first_rank") <= k) & (k <= F.col("last_rank")), F.col(value)))
        hi = F.max(F.when((F.col("first_rank") <= k2) & (k2 <= F.col("last_rank")), F.col(value)))
        frac = F.max(pos - F.floor(pos))
        aggs += [lo.alias(f"_lo_{name}"), hi.alias(f"_hi_{name}"), frac.alias(f"_fr_{name}")]
    g = r.groupBy(*by).agg(*aggs)
    out = [*[F.col(b) for b in by], F.col("n")]
    for name in names:
        lo, hi, fr = F.col(f"_lo_{name}").cast("double"), F.col(f"_hi_{name}").cast("double"), F.col(f"_fr_{name}")
        out.append(F.when(fr == 0, lo).otherwise(lo + fr * (hi - lo)).alias(name))
    return g.select(*out)


def expand_ranks(ranked: DataFrame, value: str, by: Sequence[str] = (), chunk: int = 65536) -> DataFrame:
    """One row per rank ``i`` from a per-value rank table (``first_rank``, ``n``).

    A value repeated many times is first split into chunks that are spread by a
    hash exchange, so a hot value never expands inside a single task.  The
    number of partitions is given, because Spark joins partitions that are small
    before they expand, and the chunks of any table are.
    """
    by = list(by)
    parts = _shuffle_partitions(ranked.sparkSession)
    chunks = ranked.select(
        *by,
        value,
        "first_rank",
        "n",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / chunk).cast("long") - 1)).alias("_c"),
    )
    start = F.col("first_rank") + F.col("_c") * chunk
    chunks = chunks.select(
        *by,
        value,
        start.alias("_start"),
        F.least(F.lit(chunk), F.col("n") - F.col("_c") * chunk).alias("_len"),
    ).repartition(parts, "_start")
    return chunks.select(
        *by,
        value,
        F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_len") - 1)).alias("i"),
    )
