"""Groups of names that links connect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.sources.files import scan_parquet, write_parquet
from nightjar.sources.tables import scratch_path


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every name in ``links`` (``a, b``): the least name that
    links connect with it, directly or through others.

    Each round gives a name the least root of its neighbours, and then the root
    of that root, so a chain is settled in far fewer rounds than it has links.
    Every round ends in a table under the checkpoint folder, from which lost
    tasks start again.
    """
    spark = links.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "linked_groups")
        write_parquet(df, path)
        return scan_parquet(spark, path)

    both = kept(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    roots = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        least = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("least"))
        onward = roots.select(F.col("node").alias("least"), F.col("root").alias("onward"))
        moved = kept(least.join(onward, "least", "left").select("node", F.col("root").alias("old"), F.least("least", "onward").alias("root")))
        roots = moved.select("node", "root")
        if moved.where("old <> root").isEmpty():
            return roots
