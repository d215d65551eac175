"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so adjacency lists are never collected. The edge
count never grows, and even a long chain converges in a logarithmic number of iterations.
"""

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

from tablewarden.operators.skew import skew_join
from tablewarden.storage.scratch import Materializer


def find_connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each non-root `id` to its `root`, the smallest id in its connected component.

    `input_edges` has columns `id` and `other`. `materialize` stores the edges of each iteration.
    """
    oriented_edges = input_edges.select(
        greatest("id", "other").alias("id"), least("id", "other").alias("root")
    )
    edges = materialize(oriented_edges.where("id > root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = skew_join(
        edges, _min_neighbours(edges).withColumnRenamed("id", "root"), ["root"], "left"
    )
    return joined_df.select("id", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_id = when(col("root") == col("lowest"), col("id")).otherwise(col("root"))
    joined_df = skew_join(edges, _min_neighbours(edges), ["id"])
    return joined_df.select(
        source_id.alias("id"), col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "id")).alias("is_larger", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("n")
    )
    return degrees.where("is_larger = 1 AND n > 1").count() == 0
