"""Connected components of a graph, with an iteration count logarithmic in the graph's size.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). It never increases the edge count or collects adjacency lists.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def connected_components(
    edges_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. ``checkpoint`` materializes the edges after each iteration.
    """
    endpoints = edges_df.columns
    directed_edges_df = edges_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    directed_edges_df = checkpoint(
        directed_edges_df.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(directed_edges_df):
        directed_edges_df = checkpoint(_small_star(_large_star(directed_edges_df)))
    return directed_edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbour_df = (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges_df, min_neighbour_df, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges_df, min_neighbour_df, ["node"])
        .select(child_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node has exactly one root and no root has a root of its own."""
    roles_by_id = edges_df.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    degrees_df = roles_by_id.agg(
        count_if(col("role") == "node").alias("as_node"), count("role").alias("links")
    )
    return degrees_df.filter((col("as_node") > 0) & (col("links") > 1)).isEmpty()
