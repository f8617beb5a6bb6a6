"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tablewright.operators.joins import enable_skew_join
from tablewright.storage.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs`` is an edge list with two integer columns. Large-star and small-star steps alternate
    (Kiveris et al., 2014) until the graph is a star forest, which takes few iterations even for
    long paths. No step collects a node's neighbours; each aggregates their minimum and joins it
    back.
    """
    node_cols = pairs.columns
    edges_df = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges_df = materialize(edges_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return enable_skew_join(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = edges.join(min_neighbours_df, "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = edges.join(_min_neighbours(edges), "node")
    return joined_df.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    violates_star = bool_or("is_larger") & (count("*") > 1)
    return (
        nodes_df.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
