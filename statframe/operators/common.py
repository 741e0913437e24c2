"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from statframe.operators.ranks import cumulative_weight
from statframe.sources.scratch import written

BROADCAST_GROUPS = 100_000
_SALTS = 64


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns in schema order, minus ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def scalar(one_row: DataFrame) -> Column:
    """A one-row, one-column DataFrame as a scalar subquery column.

    Spark evaluates it once before the main query and substitutes the value,
    so a global statistic reaches every row without a join.
    """
    return one_row.scalar()


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (NULL groups are real groups)."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def attach_group_values(rows: DataFrame, groups: DataFrame, keys: Sequence[str],
                        broadcast_groups: int = BROADCAST_GROUPS) -> DataFrame:
    """Bring the columns of ``groups`` (one row per ``keys``) to all ``rows`` of the group; NULL keys match.

    The group table is written once and counted.  With at most
    ``broadcast_groups`` rows it is broadcast, so the rows stay where they
    are; beyond that the join is salted, so the rows of a hot group spread
    over many tasks.
    """
    groups = written(groups, "groups")
    if groups.count() <= broadcast_groups:
        return join_null_safe(rows, F.broadcast(groups), keys)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(_SALTS)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return join_null_safe(salted, copies, [*keys, "_salt"]).drop("_salt")


def long_values(df: DataFrame, cols: Sequence[str], name: str = "column", value: str = "value",
                dtype: str = "double") -> DataFrame:
    """Unpivot ``cols`` into (name, value) rows, casting values to one type."""
    cast = df.select(*[F.col(c).cast(dtype).alias(c) for c in cols])
    return cast.unpivot([], list(cols), name, value)


def rank_rows(df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "rank",
              by: Sequence[str] = (), small: bool = False) -> DataFrame:
    """Add a 1-based rank following ``order`` = [(column, descending), ...].

    Distributed: no single-partition window, whatever the table size.  The
    order columns must identify rows uniquely (ties get an arbitrary order).
    Numeric columns sort descending by negation; text columns only ascending.
    ``small`` marks a table bounded by columns, features or models: it is
    ranked as one bucket, skipping the pass that estimates bucket boundaries.
    """
    keys = []
    tmp = df
    for i, (c, desc) in enumerate(order):
        k = f"_ok{i}"
        expr = F.col(c)
        if desc:
            expr = -expr.cast("double")
        tmp = tmp.withColumn(k, expr)
        keys.append(k)
    # NULL sort keys go last, as in a descending report.
    first = keys[0]
    if isinstance(tmp.schema[first].dataType, NumericType):
        tmp = tmp.withColumn(first, F.coalesce(F.col(first).cast("double"), F.lit(float("inf"))))
    r = cumulative_weight(tmp, keys, None, by, bounds=[] if small else None)
    return r.withColumn(name, F.col("_cum").cast("int")).drop("_cum", "_gtot", *keys)


def attach_columns(df: DataFrame, other: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Attach ``other``'s columns to the rows of ``df`` with the same identity (left join on ``id_cols``)."""
    return join_null_safe(df, other, id_cols, "left")
