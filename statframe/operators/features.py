"""Feature preparation: indicators, one-hot encoding, scaling and imputation.

Learned state (levels, means, deviations, fill values) is small -- sized by
columns and levels -- so it is computed with one aggregate, brought to the
driver and applied as literal column expressions that stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.operators.common import join_null_safe


def _level_text(v) -> str:
    return str(v)


MAX_LEVELS = 10000


def levels(df: DataFrame, cols: Sequence[str], max_levels: int = MAX_LEVELS) -> dict[str, list]:
    """Sorted distinct non-null levels per column (binary order for text, numeric
    order otherwise), from one aggregate.  A column with more than
    ``max_levels`` levels is refused: it is not a category."""
    if not cols:
        return {}
    sizes = df.agg(*[F.count_distinct(c).alias(c) for c in cols]).first()
    wide = [c for c in cols if sizes[c] > max_levels]
    if wide:
        raise ValueError(f"columns {wide} have too many levels to encode as indicators")
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    return {c: sorted(row[c]) for c in cols}


def mode_values(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value per column (ties: smallest), from one grouped count."""
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v")) for c in cols])).alias("p"))
    counts = long.select("p.*").where(F.col("v").isNotNull()).groupBy("column", "v").agg(
        F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column").agg(F.min_by(F.struct(-F.col("n"), F.col("v")),
                                                 F.struct(-F.col("n"), F.col("v"))).alias("b"))
    found = {r["column"]: r["b"]["v"] for r in best.collect()}
    out = {}
    for c in cols:
        v = found.get(c)
        t = df.schema[c].dataType.simpleString()
        if v is not None and t in ("int", "bigint", "smallint", "tinyint"):
            v = int(v)
        elif v is not None and t in ("double", "float"):
            v = float(v)
        out[c] = v
    return out


def indicator_columns(cols_levels: dict[str, list], drop_first: bool = True,
                      prefix: str = "") -> list[tuple[str, Column]]:
    """(name, 0/1 expression) per indicator named ``column_level``; NULL gives 0 on all."""
    out = []
    for c, lv in cols_levels.items():
        for v in (lv[1:] if drop_first else lv):
            out.append((f"{prefix}{c}_{_level_text(v)}",
                        F.when(F.col(c) == F.lit(v), F.lit(1)).otherwise(F.lit(0))))
    return out


def dummies(df: DataFrame, cols: Sequence[str], drop_first: bool = True, keep_source: bool = False) -> DataFrame:
    """Wide indicator columns ``column_level``, dropping the first sorted level."""
    lv = levels(df, cols)
    ind = indicator_columns(lv, drop_first)
    out = df.withColumns({n: e for n, e in ind})
    return out if keep_source else out.drop(*cols)


def dummies_long(df: DataFrame, key: str, cols: Sequence[str], drop_first: bool = True) -> DataFrame:
    """Long-form indicators: one row per (key, indicator) with value 0/1."""
    ind = indicator_columns(levels(df, cols), drop_first)
    if not ind:
        return df.sparkSession.createDataFrame([], f"{key} {df.schema[key].dataType.simpleString()}, "
                                                   "indicator string, value int")
    arr = F.array(*[F.struct(F.lit(n).alias("indicator"), e.cast("int").alias("value")) for n, e in ind])
    return df.select(key, F.explode(arr).alias("p")).select(key, "p.indicator", "p.value")


def one_hot_coverage(train: DataFrame, applied: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For each (column, level) among applied rows: how many rows carry it and its
    one-hot slot ``column_level`` if the level was seen in training, else NULL
    (an unseen level encodes as all zeros)."""
    def long(df):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cols
        ])).alias("p")).select("p.column", "p.level")

    seen = long(train).where(F.col("level").isNotNull()).distinct().withColumn("_seen", F.lit(True))
    counts = long(applied).groupBy("column", "level").agg(F.count(F.lit(1)).alias("rows"))
    j = join_null_safe(counts, seen, ["column", "level"], "left")
    slot = F.when(F.col("_seen"), F.concat_ws("_", F.col("column"), F.col("level")))
    return j.select("column", "level", slot.alias("slot"), F.col("rows").cast("long"))


def scale_stats(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(mean, population std with 0 replaced by 1) per column over non-null training values."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        out[c] = (m if m is not None else 0.0, s if (s is not None and s != 0) else 1.0)
    return out


def standard_scale(train: DataFrame, df: DataFrame, cols: Sequence[str],
                   stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Centre and divide by the training population std (0 counts as 1); NULL stays NULL."""
    st = stats or scale_stats(train, cols)
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(st[c][0])) / F.lit(st[c][1]) for c in cols})


def impute_mean(df: DataFrame, cols: Sequence[str], source: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the column mean (of ``source``, default ``df``); columns become double."""
    src = source if source is not None else df
    row = src.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(row[c])) for c in cols})


def impute_median(df: DataFrame, cols: Sequence[str], source: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the interpolated median (exact, via distributed ranks)."""
    from statframe.operators.common import long_values
    from statframe.operators.ranks import exact_quantiles

    src = source if source is not None else df
    med = exact_quantiles(long_values(src, cols), "value", [0.5], ["median"], by=["column"]).collect()
    m = {r["column"]: r["median"] for r in med}
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m.get(c))) for c in cols})


def impute_mode(df: DataFrame, cols: Sequence[str], source: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the most frequent value (ties: smallest)."""
    src = source if source is not None else df
    modes = mode_values(src, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c])) for c in cols})


@dataclass
class Preprocessor:
    """Fitted feature preparation: numeric columns mean-filled and standardised,
    categorical columns mode-filled and one-hot encoded with every level."""

    numeric: list[str]
    categorical: list[str]
    fills: dict = field(default_factory=dict)
    centers: dict = field(default_factory=dict)
    scales: dict = field(default_factory=dict)
    cat_levels: dict = field(default_factory=dict)

    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.numeric]
        for c in self.categorical:
            names += [f"cat__{c}_{_level_text(v)}" for v in self.cat_levels[c]]
        return names

    def feature_columns(self) -> list[Column]:
        cols = []
        for c in self.numeric:
            filled = F.coalesce(F.col(c).cast("double"), F.lit(self.fills[c]))
            cols.append(((filled - F.lit(self.centers[c])) / F.lit(self.scales[c])).alias(f"num__{c}"))
        for c in self.categorical:
            filled = F.coalesce(F.col(c).cast("string"), F.lit(self.fills[c]))
            for v in self.cat_levels[c]:
                cols.append(F.when(filled == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
                            .alias(f"cat__{c}_{_level_text(v)}"))
        return cols

    def transform(self, df: DataFrame, keep: Sequence[str] = (), vector: str = "features") -> DataFrame:
        """Feature columns plus an assembled vector column (unseen levels encode as zeros)."""
        d = df.select(*keep, *self.feature_columns())
        return VectorAssembler(inputCols=self.feature_names(), outputCol=vector).transform(d)

    def table(self, spark) -> DataFrame:
        """One row per feature: position, name, fill value, centre and scale."""
        rows = []
        pos = 0
        for c in self.numeric:
            rows.append((pos, f"num__{c}", repr(float(self.fills[c])) if self.fills[c] is not None else None,
                         float(self.centers[c]), float(self.scales[c])))
            pos += 1
        for c in self.categorical:
            for v in self.cat_levels[c]:
                rows.append((pos, f"cat__{c}_{_level_text(v)}", self.fills[c], None, None))
                pos += 1
        return spark.createDataFrame(rows, "position int, feature string, fill string, center double, scale double")


def fit_preprocessor(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> Preprocessor:
    """Fit fills, centres, scales and levels on ``train`` with a few small aggregates."""
    numeric, categorical = list(numeric), list(categorical)
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.var_pop(x).alias(f"v_{c}"), F.count(x).alias(f"n_{c}")]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    row = train.agg(*aggs).first()
    pre = Preprocessor(numeric, categorical)
    rows = row["_rows"]
    for c in numeric:
        m, v, n = row[f"m_{c}"], row[f"v_{c}"], row[f"n_{c}"]
        pre.fills[c] = m if m is not None else 0.0
        pre.centers[c] = pre.fills[c]
        # Filling with the mean keeps the mean and shrinks the variance by n/rows.
        var = (v or 0.0) * n / rows if rows else 0.0
        sd = var ** 0.5
        pre.scales[c] = sd if sd > 0 else 1.0
    text = train.select(*[F.col(c).cast("string").alias(c) for c in categorical])
    modes = mode_values(text, categorical)
    for c in categorical:
        pre.fills[c] = modes[c]
    filled = text.select(*[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) for c in categorical])
    pre.cat_levels = levels(filled, categorical)
    return pre
