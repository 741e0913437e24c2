"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.stages import kept


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in ``links`` (columns ``a``, ``b``).

    The component is the smallest id that can be reached.  Each round hangs the
    neighbours of every id below the smallest of them, first the larger ones
    and then the smaller ones, until each component is a star around its
    smallest id.  Links shrink to at most one per id, no neighbour list is
    gathered, and rounds grow with the logarithm of a component's width.
    """
    stars = kept(_directed(links), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = kept(_below_smallest(_above_smallest(stars)), "links")
    heads = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(heads)


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller id."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _above_smallest(stars: DataFrame) -> DataFrame:
    """Hang every larger neighbour of an id below the smallest id among it and its neighbours."""
    both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _below_smallest(stars: DataFrame) -> DataFrame:
    """Hang an id and its smaller neighbours below the smallest of them."""
    smallest = stars.groupBy("a").agg(F.min("b").alias("m"))
    moved = stars.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()
