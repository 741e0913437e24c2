"""Tables that a job writes between its steps, and joins whose small side is measured first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.sources.scratch import new_folder

BROADCAST_ROWS = 500_000


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs a reread and
    not the work before them.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it has at most BROADCAST_ROWS rows.

    Wide rows on the other side then stay where they are; a larger table meets them in a shuffled join.
    """
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def only_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the one-column table ``keys``."""
    return df.join(_small(keys), key, "left_semi")


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or not in the one-column table ``keys``."""
    return df.join(_small(keys), key, "left_anti")


def join_sized(df: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` with the columns of ``values``, a table of small rows with one row per ``key``."""
    return df.join(_small(values), key, "left")


def join_groups(df: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """All rows of ``df`` with the columns of ``groups``, which has one row per ``key`` and its rows in ``df`` as ``size``.

    At most 1,000 keys can hold over a thousandth of the rows each.  Those are
    broadcast, so their rows stay where they are; the others meet in a
    shuffled join in which no key is larger than that.
    """
    large = F.col(size) * 1000 > df.count()
    hot = F.broadcast(groups.where(large))
    others = df.join(hot.select(key), key, "left_anti").join(groups.where(~large), key, "left")
    return df.join(hot, key).unionByName(others)
