"""Connected components of a graph whose links do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwright.session import run_dir


def _stored(frame: DataFrame, purpose: str) -> DataFrame:
    folder = run_dir(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """(id, root) of every linked node; root is the smallest id of its component.

    ``links`` has two long columns a and b. Each round joins every node to its smallest
    neighbour and shrinks the graph to the nodes that remain, until no link is left.
    """
    links = _stored(links.select("a", "b").where("a <> b"), "links")
    both = links.select("a").union(links.select("b")).distinct()
    labels = both.select(F.col("a").alias("id"), F.col("a").alias("root"))
    while not links.isEmpty():
        around = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
        parents = _stored(around.select(F.col("a").alias("root"), F.least("a", "b").alias("parent")), "parents")
        # A second step up halves the number of rounds that long chains take.
        above = parents.select(F.col("root").alias("parent"), F.col("parent").alias("top"))
        parents = _stored(parents.join(above, "parent").select("root", "top"), "parents")
        labels = _stored(labels.join(parents, "root", "left").select("id", F.coalesce("top", "root").alias("root")), "labels")
        a, b = (parents.select(F.col("root").alias(c), F.col("top").alias(f"{c}_top")) for c in "ab")
        moved = links.join(a, "a").join(b, "b").select(F.col("a_top").alias("a"), F.col("b_top").alias("b"))
        links = _stored(moved.where("a <> b").distinct(), "links")
    return labels
