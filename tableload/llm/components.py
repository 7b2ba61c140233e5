"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.llm.storage import saved


def fingerprint(links: DataFrame) -> tuple:
    """A number that changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def star(links: DataFrame, every: bool) -> DataFrame:
    """Tie each node's neighbours to the least of them and itself: the larger
    neighbours if ``every`` link counts in both directions, else the smaller.
    Least values are aggregated first, so a node may have any number of links."""
    if every:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = links.join(least, "a")
    if every:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.toDF("a", "b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``) that isn't the
    least of its component, which names the component.

    Alternating stars shorten all paths at once, so the number of passes grows
    with the logarithm of the longest one.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = saved(links)
    before = fingerprint(links)
    while before[0]:
        links = saved(star(saved(star(links, every=True)), every=False))
        after = fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
