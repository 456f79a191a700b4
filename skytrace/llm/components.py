"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.sources.tables import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction, repeats and
    self-loops do not matter, edges with a null end are ignored. Returns ``node`` and
    ``component``, one row per node that has an edge to another node. Each round links the
    larger neighbours of every node to its smallest neighbour, then the smaller ones, which
    leaves stars after a number of rounds logarithmic in the longest chain. A round's edges
    are written as a table, so neither lineage nor the driver grows.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")

    def stored(df: DataFrame, step: int) -> DataFrame:
        df.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    def unsettled(df: DataFrame) -> int:
        """Nodes that keep the edges from being stars: with two links up, or links up and down."""
        ends = df.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            df.select("b", F.lit(0), F.lit(1)))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").count()

    def to_smallest(pairs: DataFrame) -> DataFrame:
        """Pairs (node, neighbour): link each neighbour to the smallest node around."""
        least = pairs.groupBy("u").agg(F.min("v").alias("least"))
        least = least.select("u", F.least("u", "least").alias("least"))
        return pairs.join(least, "u")

    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), 0)
    step = 0
    while unsettled(now):
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            now.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = to_smallest(large)
        now = stored(small.select(F.col("v").alias("a"), F.col("least").alias("b"))
                     .union(small.select(F.col("u").alias("a"), F.col("least").alias("b")))
                     .where("a <> b").distinct(), step := step + 1)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
