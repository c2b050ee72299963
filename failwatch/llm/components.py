"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.documents import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest reachable node. Roots are omitted.

    Each step is an aggregation and a join, so the edges of a high-degree node are never collected in one task. The
    number of steps is logarithmic in the longest path, and each step reads from a materialized table.
    """
    endpoints = [F.col(name) for name in edge_list.columns]
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize(edges.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    minima = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        edges.join(minima, "root", "left")
        .select("node", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("has_smaller"), F.count("*").alias("degree")
    )
    return degrees.filter("has_smaller = 1 and degree > 1").count() == 0
