"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.llm.texts import materialise


def _star(neighbours: DataFrame) -> DataFrame:
    """Add to ``neighbours`` (node, other) the least of each node and all that it sees."""
    least = neighbours.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return neighbours.join(least, "node").select("node", "other", "least")


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the least node it is linked to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the least node it sees, then its smaller ones and itself.
    Each round is two aggregations and joins over tables no larger than the
    edges, and is written to shared storage, so a lost executor repeats one
    round at most. Returns (node, root) for every node; roots included.
    """
    links = materialise(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    mark = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        large = _star(both).where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        down = large.select(F.col("a").alias("node"), F.col("b").alias("other"))
        small = _star(down)
        links = materialise(
            small.where("other != least").select(F.col("other").alias("a"), F.col("least").alias("b")).union(small.select("node", "least")).distinct(), "links"
        )
        before, mark = mark, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
