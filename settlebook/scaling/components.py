"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and the iteration count is logarithmic in the longest path's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from settlebook.cluster.scratch import ScratchDir, spill
from settlebook.scaling.skew import salted_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``edges_df`` must have two columns of the same orderable type. Edges are undirected.
    """
    endpoint_cols = edges_df.columns
    current_edges_df = spill(
        edges_df.select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct()
    )
    while not _is_star_forest(current_edges_df):
        with ScratchDir(edges_df.sparkSession) as scratch:
            current_edges_df = spill(
                _small_star(scratch.spill(_large_star(current_edges_df)))
            )
    return current_edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return salted_join(edges_df, min_neighbours_df, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        salted_join(edges_df, _min_neighbours(edges_df), ["node"])
        .select(new_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    return (
        edges_df.select(posexplode(array("root", "node")).alias("has_root", "end"))
        .groupBy("end")
        .agg(F.max("has_root").alias("has_root"), count("*").alias("links"))
        .filter((col("has_root") == 1) & (col("links") > 1))
        .isEmpty()
    )
