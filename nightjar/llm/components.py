"""Connected components of an undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.storage import stored


def _stars(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Tie each node's neighbours to the least node next to it.

    With ``smaller_only``, the neighbours are those with a smaller id, plus the
    node itself; else those with a larger id.
    """
    if smaller_only:
        sided = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        sided = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
    least = sided.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
    joined = sided.join(least, "node")
    if smaller_only:
        tied = joined.select(F.col("near").alias("a"), F.col("root").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
    else:
        tied = joined.where("near > node").select(F.col("near").alias("a"), F.col("root").alias("b"))
    return tied.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two long columns ``a`` and ``b``. The result has one row per
    node that has a link to another node: ``node``, ``component`` (the smallest
    node reachable). Links to itself and links with a null count for nothing.

    A round costs two shuffles of the remaining links, and the number of rounds
    grows with the logarithm of the longest chain. Every round ends in a stored
    table, so the plan does not grow.
    """
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "links")
    while True:
        contracted = stored(_stars(_stars(links, False), True), "links")
        # Each link is now (node, smaller node). Done when every node has one link, to a root.
        roots = contracted.select(F.col("b").alias("a")).distinct()
        unsettled = contracted.join(roots, "a", "left_semi").limit(1).count() or (
            contracted.groupBy("a").count().where("count > 1").limit(1).count()
        )
        if not unsettled:
            return contracted.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                contracted.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        links = contracted
