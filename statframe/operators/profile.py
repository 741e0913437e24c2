"""Profiling and distribution summaries: the tables behind charts and summaries.

Every statistic is computed by aggregates; only a handful of scalars (a min,
a max, a bin width) ever reach the driver, and only to shape later
expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.functions.distributions import normal_ppf
from statframe.functions.scalar import MISSING_TOKENS, month_bucket, round_half_even
from statframe.operators.common import (
    attach_group_values,
    join_null_safe,
    long_values,
    numeric_columns,
    rank_rows,
    scalar,
)
from statframe.operators.ranks import exact_quantiles, expand_ranks, global_rank, ranked_quantiles
from statframe.sources.scratch import written


def describe(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """Per numeric column: non-null count, mean, sample std, min, quartiles, max.

    Exact quartiles interpolate at (n-1)q using distributed ranks; with
    ``exact=False`` they come from ``percentile_approx`` in the same pass.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    stats = df.agg(*[
        F.struct(
            F.count(c).cast("long").alias("count"),
            F.avg(F.col(c).cast("double")).alias("mean"),
            F.stddev_samp(F.col(c).cast("double")).alias("std"),
            F.min(F.col(c)).cast("double").alias("min"),
            F.max(F.col(c)).cast("double").alias("max"),
        ).alias(c)
        for c in cols
    ])
    stats = stats.unpivot([], cols, "column", "s").select("column", "s.*")
    long = long_values(df, cols)
    if exact:
        qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by=["column"]).drop("n")
    else:
        qs = long.groupBy("column").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("_q")
        ).select("column", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    out = stats.join(qs, "column", "left")
    return out.select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_describe(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles (rank error about 1/accuracy)."""
    long = long_values(df, cols).where(F.col("value").isNotNull())
    return long.groupBy("column").agg(
        F.count("value").cast("long").alias("count"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"),
    ).select("column", "count", "mean", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
             F.col("_q")[2].alias("q75"), "max")


def is_missing(df: DataFrame, c: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """NULL, or for text columns one of the missing-value tokens (exact match)."""
    dtype = df.schema[c].dataType.simpleString()
    col = F.col(c)
    if dtype == "string":
        return col.isNull() | col.isin(list(tokens))
    return col.isNull()


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None,
                    tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Columns with missing values: count, percent (2 places, half to even), rank."""
    cols = list(cols) if cols is not None else df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, c, tokens)).alias(c) for c in cols],
    )
    long = agg.unpivot(["_rows"], cols, "column", "missing").where(F.col("missing") > 0)
    long = long.select(
        "column",
        F.col("missing").cast("long").alias("missing"),
        round_half_even(100.0 * F.col("missing") / F.col("_rows"), 2).alias("missing_pct"),
    )
    return rank_rows(long, [("missing", True), ("column", False)], small=True).select("column", "missing", "missing_pct", "rank")


def value_counts(df: DataFrame, col: str, digits: int | None = None) -> DataFrame:
    """Count and share (percent) per non-null value, with rank 1 = most frequent."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = scalar(counts.agg(F.sum("count")))
    pct = 100.0 * F.col("count") / total
    if digits is not None:
        pct = round_half_even(pct, digits)
    return rank_rows(counts.withColumn("pct", pct), [("count", True), (col, False)])


def cross_counts(df: DataFrame, col: str, by: str, name: str = "count") -> DataFrame:
    """Two-way frequency table; NULL levels are groups of their own."""
    return df.groupBy(col, by).agg(F.count(F.lit(1)).alias(name))


def monthly_sum(df: DataFrame, ts: str, value: str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per calendar month (yyyy-MM) of ``ts``; empty months absent."""
    return df.groupBy(month_bucket(ts).alias("month")).agg(F.sum(value).cast("long").alias(name))


def distinct_by_group(df: DataFrame, group: str, col: str, approx: bool = False,
                      rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """Distinct non-null ``col`` values per group (exact, or HyperLogLog++ with ``approx``)."""
    agg = F.approx_count_distinct(col, rsd) if approx else F.count_distinct(col)
    return df.groupBy(group).agg(agg.cast("long").alias(name))


def column_totals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One total per column (NULLs skipped, 0 when all are NULL)."""
    agg = df.agg(*[F.coalesce(F.sum(c).cast("long"), F.lit(0).cast("long")).alias(c) for c in cols])
    return agg.unpivot([], list(cols), "column", "total")


def count_where(df: DataFrame, predicates: Mapping[str, Column], total: str = "rows") -> DataFrame:
    """Row count plus one conditional count per named predicate (NULL counts as false)."""
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()]
    return df.agg(*aggs)


def _pair_corr(a: Column, b: Column) -> Column:
    both = a.isNotNull() & b.isNotNull()
    cov = F.covar_samp(F.when(both, a), F.when(both, b))
    sa = F.stddev_samp(F.when(both, a))
    sb = F.stddev_samp(F.when(both, b))
    r = F.try_divide(cov, sa * sb)
    return F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    Rows are grouped by their pattern of NULLs; each pattern gets the plain
    sums of shifted values and cross products (one aggregate of about p^2/2
    sums).  Each pattern row is then exploded into the column pairs it
    completes and the pair sums are added up -- so no per-row pair explosion
    and no per-pair conditional aggregate.  Values are shifted by their mean
    first to avoid cancellation.  NULL when fewer than two complete rows or a
    column is constant on them; the diagonal is exactly 1 where defined.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    p = len(cols)
    shift = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    q = [f"`{c}`" for c in cols]
    x = [f"(CAST({q[i]} AS DOUBLE) - ({float(shift[c] or 0.0)!r}))" for i, c in enumerate(cols)]
    xz = [f"coalesce({xi}, 0D)" for xi in x]
    mask = "concat(" + ", ".join(f"CASE WHEN {qi} IS NULL THEN '0' ELSE '1' END" for qi in q) + ")"
    sums = ["count(1) AS n"] + [f"sum({xz[i]}) AS s{i}" for i in range(p)]
    sums += [f"sum({xz[i]} * {xz[j]}) AS q{i}_{j}" for i in range(p) for j in range(i, p)]
    by_mask = df.groupBy(F.expr(mask).alias("_mask")).agg(*[F.expr(e) for e in sums])
    pairs = []
    for i in range(p):
        for j in range(i, p):
            pairs.append(
                f"CASE WHEN substring(_mask, {i + 1}, 1) = '1' AND substring(_mask, {j + 1}, 1) = '1' THEN "
                f"named_struct('i', {i}, 'j', {j}, 'n', n, 'sa', s{i}, 'sb', s{j}, 'qaa', q{i}_{i}, "
                f"'qbb', q{j}_{j}, 'qab', q{i}_{j}) END")
    arr = "filter(array(" + ", ".join(pairs) + "), e -> e IS NOT NULL)"
    exploded = by_mask.select(F.explode(F.expr(arr)).alias("e")).select("e.*")
    tot = exploded.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "qaa", "qbb", "qab"]])
    n = F.col("n").cast("double")
    vaa = F.col("qaa") - F.col("sa") * F.col("sa") / n
    vbb = F.col("qbb") - F.col("sb") * F.col("sb") / n
    cab = F.col("qab") - F.col("sa") * F.col("sb") / n
    # Treat a deviation sum that is zero up to rounding as a constant column.
    tiny_a = vaa <= 1e-12 * F.greatest(F.col("qaa"), F.lit(1e-300))
    tiny_b = vbb <= 1e-12 * F.greatest(F.col("qbb"), F.lit(1e-300))
    defined = (F.col("n") >= 2) & ~tiny_a & ~tiny_b
    r = F.when(defined & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        defined, F.least(F.greatest(cab / F.sqrt(vaa * vbb), F.lit(-1.0)), F.lit(1.0)))
    names = F.array(*[F.lit(c) for c in cols])
    upper = tot.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                       F.element_at(names, F.col("j") + 1).alias("col_b"), r.alias("corr"))
    # Pairs without any complete row still get a (NULL) entry.
    spark = df.sparkSession
    grid = spark.createDataFrame([(cols[i], cols[j]) for i in range(p) for j in range(i, p)], "col_a string, col_b string")
    upper = grid.join(upper, ["col_a", "col_b"], "left")
    lower = upper.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    return upper.unionByName(lower)


def target_correlation(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Correlation of each feature with ``target`` (pairwise-complete), rank 1 = largest."""
    t = F.col(target).cast("double")
    exprs = [F.struct(F.lit(f).alias("feature"), _pair_corr(F.col(f).cast("double"), t).alias("corr"))
             for f in features]
    long = df.agg(F.array(*exprs).alias("a")).select(F.explode("a").alias("p")).select("p.*")
    return rank_rows(long, [("corr", True), ("feature", False)], small=True)


def _minmax(df: DataFrame, col: str):
    row = df.agg(F.min(F.col(col).cast("double")).alias("lo"), F.max(F.col(col).cast("double")).alias("hi"),
                 F.count(col).alias("n")).first()
    return row["lo"], row["hi"], row["n"]


def nice_width(lo: float, hi: float, max_bins: int = 40) -> float:
    """Smallest width 1, 2 or 5 x 10^k with floor(hi/w) - floor(lo/w) + 1 <= max_bins."""
    span = hi - lo
    k = int(math.floor(math.log10(span / max_bins))) - 1 if span > 0 else (
        int(math.floor(math.log10(abs(hi)))) - 1 if hi != 0 else 0)
    while True:
        for m in (1, 2, 5):
            w = m * 10.0 ** k if k < 0 else float(m * 10 ** k)
            if math.floor(hi / w) - math.floor(lo / w) + 1 <= max_bins:
                return w
        k += 1


def histogram_nice(df: DataFrame, col: str, max_bins: int = 40) -> DataFrame:
    """Counts in round-number bins [start, start + width), empty bins included."""
    spark = df.sparkSession
    lo, hi, n = _minmax(df, col)
    schema = "bin_start double, bin_end double, count bigint"
    if not n:
        return spark.createDataFrame([], schema)
    w = nice_width(lo, hi, max_bins)
    first, last = math.floor(lo / w), math.floor(hi / w)
    counts = df.where(F.col(col).isNotNull()).groupBy(
        F.floor(F.col(col).cast("double") / F.lit(w)).alias("idx")).agg(F.count(F.lit(1)).alias("count"))
    # The bin list is at most max_bins rows: a proven bound.
    bins = spark.range(first, last + 1).withColumnRenamed("id", "idx")
    out = bins.join(F.broadcast(counts), "idx", "left")
    return out.select((F.col("idx") * F.lit(w)).alias("bin_start"), ((F.col("idx") + 1) * F.lit(w)).alias("bin_end"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count")).orderBy("bin_start")


def equal_width_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based bin of ``v`` among ``bins`` equal-width bins over [lo, hi], the
    last bin closed.  Edges are lo + j * width, and a value sitting on an edge
    goes to the bin that starts there (edge-corrected like NumPy's histogram)."""
    if hi == lo:
        return F.lit(1)
    w = (hi - lo) / bins
    v = v.cast("double")
    raw = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))

    def edge(j: Column) -> Column:
        return j.cast("double") * F.lit(w) + F.lit(lo)

    idx = F.when(v < edge(idx), idx - 1).otherwise(idx)
    idx = F.when((v >= edge(idx + 1)) & (idx != bins - 1), idx + 1).otherwise(idx)
    return (idx + 1).cast("int")


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over min..max with all ``bins`` bins present."""
    spark = df.sparkSession
    lo, hi, n = _minmax(df, col)
    schema = "bin int, lower double, upper double, count bigint"
    if not n:
        return spark.createDataFrame([], schema)
    counts = df.where(F.col(col).isNotNull()).groupBy(equal_width_bin(F.col(col), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    w = (hi - lo) / bins
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    if hi == lo:
        lower, upper = F.lit(lo), F.lit(lo)
    else:
        lower = (F.col("bin") - 1).cast("double") * F.lit(w) + F.lit(lo)
        upper = F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.col("bin").cast("double") * F.lit(w) + F.lit(lo))
    return out.select("bin", lower.alias("lower"), upper.alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count")).orderBy("bin")


def kde(df: DataFrame, col: str, grid: int = 200, hist_bins: int = 20) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid over min..max.

    Bandwidth = sample std * n^(-1/5).  One aggregate over the value counts
    evaluates all grid points, so the work is linear in the distinct values.
    ``count_scale`` rescales the curve to a ``hist_bins``-bin histogram.
    """
    spark = df.sparkSession
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    s = vals.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                 F.stddev_samp("v").alias("sd")).first()
    n, lo, hi, sd = s["n"], s["lo"], s["hi"], s["sd"]
    schema = "point int, x double, density double, count_scale double"
    if not n:
        return spark.createDataFrame([], schema)
    step = (hi - lo) / (grid - 1)
    xs = [lo + j * step for j in range(grid)]
    h = sd * n ** (-0.2) if (sd is not None and n >= 2) else None
    if h is None or h == 0:
        rows = [(j, xs[j], None, None) for j in range(grid)]
        return spark.createDataFrame(rows, schema)
    vc = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    sums = [F.sum(F.col("c") * F.exp(-0.5 * F.pow((F.lit(x) - F.col("v")) / F.lit(h), 2))) for x in xs]
    arr = vc.agg(F.array(*sums).alias("s"))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    out = arr.select(F.posexplode("s").alias("point", "s"))
    dens = F.col("s") * F.lit(norm)
    return out.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo) + F.col("point").cast("double") * F.lit(step)).alias("x"),
        dens.alias("density"),
        (dens * F.lit(n * (hi - lo) / hist_bins)).alias("count_scale"),
    )


def box_minmax(df: DataFrame, value: str, by: str) -> DataFrame:
    """Five-number summary per group: n, min, q1, median, q3, max (exact)."""
    q = exact_quantiles(df.select(by, F.col(value).cast("double").alias(value)), value,
                        [0.0, 0.25, 0.5, 0.75, 1.0], ["min", "q1", "median", "q3", "max"], by=[by])
    return q.select(by, F.col("n").cast("long").alias("n"), "min", "q1", "median", "q3", "max")


def box_tukey(df: DataFrame, value: str, by, k: float = 1.5) -> DataFrame:
    """Tukey boxes per group (``by`` is a column name or a list of them): quartiles,
    whiskers at the furthest data points within k IQR of the quartiles, and the
    number of points beyond them."""
    keys = [by] if isinstance(by, str) else list(by)
    d = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # Everything follows from the distinct values with their counts; the rows are read once.
    ranks = written(global_rank(d, "_v", keys), "ranks")
    q = ranked_quantiles(ranks, "_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=keys)
    j = attach_group_values(ranks.select(*keys, "_v", F.col("n").alias("_times")), q.select(*keys, "q1", "q3"), keys)
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - k * iqr, F.col("q3") + k * iqr
    inside = (F.col("_v") >= lo_f) & (F.col("_v") <= hi_f)
    w = j.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("_times"))).cast("long").alias("outliers"),
    )
    out = join_null_safe(q, w, keys)
    return out.select(*keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


def qq_normal(df: DataFrame, col: str) -> DataFrame:
    """Normal Q-Q points at Filliben positions with the least-squares line.

    Rows: i (1..N), theoretical quantile, ordered value, slope, intercept.
    """
    ranks = written(global_rank(df.select(F.col(col).cast("double").alias("v")), "v"), "ranks")
    pts = expand_ranks(ranks, "v")
    n = scalar(ranks.agg(F.sum("n")))
    last = F.pow(F.lit(0.5), 1.0 / n)
    m = (F.when(F.col("i") == n, last).when(F.col("i") == 1, 1.0 - last)
         .otherwise((F.col("i") - 0.3175) / (n + 0.365)))
    pts = pts.select("i", m.alias("_p"), F.col("v").alias("ordered"))
    pts = pts.select("i", normal_ppf(F.col("_p")).alias("theoretical"), "ordered")
    fit = scalar(pts.agg(F.struct(F.regr_slope("ordered", "theoretical").alias("slope"),
                                  F.regr_intercept("ordered", "theoretical").alias("intercept"))))
    return pts.select("i", "theoretical", "ordered", fit["slope"].alias("slope"), fit["intercept"].alias("intercept"))


def scatter_bins(df: DataFrame, x: str, y: str, hue: str, bins: int = 50) -> DataFrame:
    """Joint distribution as counts per (x_bin, y_bin, hue) cell of a bins x bins grid."""
    d = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = d.agg(F.min(F.col(x).cast("double")), F.max(F.col(x).cast("double")),
              F.min(F.col(y).cast("double")), F.max(F.col(y).cast("double"))).first()
    if r[0] is None:
        return df.sparkSession.createDataFrame([], f"x_bin int, y_bin int, {hue} int, count bigint")
    return d.groupBy(
        equal_width_bin(F.col(x), r[0], r[1], bins).alias("x_bin"),
        equal_width_bin(F.col(y), r[2], r[3], bins).alias("y_bin"),
        F.col(hue),
    ).agg(F.count(F.lit(1)).alias("count"))
