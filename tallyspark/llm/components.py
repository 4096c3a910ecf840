"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import kept


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (columns ``a`` and ``b``) with the smallest node it can reach.

    Returns ``node`` and ``component``. Every pass points a node's larger neighbours, and then
    its smaller ones, at the smallest node seen; the passes end when nothing changes, after a
    number that grows with the logarithm of the longest path. All rows stay in Spark.
    """
    links = kept(_directed(links), "links")
    before = _state(links)
    while True:
        links = kept(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return (
        links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        .unionByName(roots.select("node", F.col("node").alias("component")))
    )


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller ``b``."""
    return (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
    )


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    around = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        around = around.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = around.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return _directed(moved)


def _state(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    )
