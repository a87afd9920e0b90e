"""Connected components of a link table that may hold very large groups.

Alternates two star steps until the links no longer change: every node hangs its larger
neighbours, then itself and its smaller ones, below the smallest id it knows. Each step is an
aggregate with map-side combine and a join, so a node with very many links is split by
adaptive execution. The result of every round is cut with ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcost.session import shared_dir


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over links (a, b) with a > b."""
    seen = links
    if larger:
        seen = links.select(F.inline(F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    least = seen.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    hung = seen.join(least, "a")
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b")))
    return hung.where("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``id`` and ``component`` (its smallest id) of every id that has a link.

    Links may repeat and may point either way. Links with a null end or from an id to itself
    are ignored; an empty table gives an empty result.
    """
    shared_dir(links.sparkSession)
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = _hang(_hang(links, larger=True), larger=False).checkpoint()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
