"""Find masked columns that propagate to downstream tables whose rules do not mask them.

Runs a multi-source breadth-first search from all nodes that mask a column. Each node keeps one row
per column name, not per ancestor, to avoid row explosion at hubs with many parents and children.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, struct

from tablewarden.keys import COLUMN_KEY, NODE_KEY, PROJECT_KEY, TABLE_KEY
from tablewarden.operators.catalog import rename_table_to_model
from tablewarden.operators.masking_rules import explode_masked_columns
from tablewarden.operators.skew import (
    Lookup,
    salted_join,
    skew_join,
    estimate_task_count,
    tiled_join,
)
from tablewarden.session import run_concurrently
from tablewarden.storage.scratch import Staging, checkpoint

HOPS_PER_PASS = 4
CHILDREN_PER_CHUNK = 64

# Beyond this depth, each pass tries to double the hop length (path doubling), so a chain of thousands
# of nodes takes only a few passes. Doubling is skipped if it would produce too many paths.
DEEP_LINEAGE = 16
MAX_PATHS_PER_DEPENDENCY = 16

_NODE_COLUMN_KEY = [*NODE_KEY, "column_name"]


def lineage_mask_gaps(
    manifest_nodes: DataFrame, masked_nodes: DataFrame, catalog_columns: DataFrame
) -> DataFrame:
    """Find each node's unmasked columns that an ancestor masks; `source_id` is the nearest such ancestor."""
    dependencies = (
        manifest_nodes.select("project_name", explode("depends_on"), "unique_id").toDF(
            *NODE_KEY, "child_id"
        )
        # Otherwise Spark infers this filter for only one of a hop's two uses and computes the hop twice.
        .where("child_id IS NOT NULL")
    )
    masked_columns = explode_masked_columns(masked_nodes, NODE_KEY).distinct()
    edges, seeds = run_concurrently(
        manifest_nodes.sparkSession,
        lambda: checkpoint(dependencies.distinct()),
        lambda: checkpoint(
            masked_columns.selectExpr("*", "unique_id AS source_id", "0 AS distance")
        ),
    )
    with Staging(manifest_nodes.sparkSession) as staging:
        inherited = _propagate_downstream(seeds, edges, staging).where("distance > 0")
    with_table_key = skew_join(
        inherited, masked_nodes.select(*NODE_KEY, *TABLE_KEY), NODE_KEY
    )
    gaps = skew_join(
        with_table_key, rename_table_to_model(catalog_columns), COLUMN_KEY, "left_semi"
    )
    return gaps.select(*inherited.columns)


def _propagate_downstream(
    seeds: DataFrame, edges: DataFrame, staging: Staging
) -> DataFrame:
    """For each node and column name, find the nearest node (itself or an ancestor) that masks the column."""
    visited, depth = seeds, 0
    hops = edges
    stride = 1
    children = _Children.of(edges, staging)
    while not (frontier := visited.where(col("distance") > depth - stride)).isEmpty():
        if depth >= DEEP_LINEAGE:
            active_projects = frontier.select(*PROJECT_KEY).distinct()
            # A checkpoint would retain Spark's size estimate, which is squared by each doubling.
            hops = staging.keep(
                salted_join(hops, active_projects, PROJECT_KEY, spread_by=hops.columns)
            )
            if _count_two_hop_paths(hops) <= MAX_PATHS_PER_DEPENDENCY * edges.count():
                hops = staging.keep(_build_two_hop_edges(hops))
                stride = 2 * stride
                frontier = visited.where(col("distance") > depth - stride)
                children = _Children.of(hops, staging)
        reached = [visited]
        for _ in range(HOPS_PER_PASS):
            frontier = _expand_frontier(frontier, children, stride)
            reached.append(frontier)
        visited = checkpoint(
            _select_nearest_source(reduce(DataFrame.unionByName, reached))
        )
        depth += HOPS_PER_PASS * stride
    return visited


class _Children(NamedTuple):
    """Salted outgoing edges (`hops`). `hubs` holds each hub's bucket count; other nodes use one bucket."""

    hops: DataFrame
    hubs: Lookup

    @classmethod
    def of(cls, hops: DataFrame, staging: Staging) -> "_Children":
        bucket_counts = hops.groupBy(*NODE_KEY).agg(
            ceil(count("*") / CHILDREN_PER_CHUNK).alias("parts")
        )
        hubs = Lookup.of(bucket_counts.where("parts > 1"), NODE_KEY, staging.keep)
        salt = expr("pmod(xxhash64(child_id), coalesce(parts, 1)) AS part")
        salted_hops = hubs.join(hops, "left", spread_by=["child_id"]).select(
            *hops.columns, salt
        )
        return cls(salted_hops, hubs)

    def join(self, df: DataFrame) -> DataFrame:
        """Join each row to every `child_id` of its node, replicating hub rows across all salt buckets."""
        salt = expr("explode(sequence(0, coalesce(parts, 1) - 1)) AS part")
        replicated = self.hubs.join(df, "left", spread_by=["column_name"]).select(
            *df.columns, salt
        )
        # Set the partition count explicitly, or AQE would coalesce the small partitions again.
        repartitioned = replicated.repartition(
            estimate_task_count(self.hops), *NODE_KEY, "part"
        )
        return repartitioned.join(self.hops, [*NODE_KEY, "part"])


def _expand_frontier(
    frontier: DataFrame, children: _Children, stride: int
) -> DataFrame:
    updated_cols = {"unique_id": col("child_id"), "distance": col("distance") + stride}
    return _select_nearest_source(children.join(frontier).withColumns(updated_cols))


def _select_nearest_source(paths: DataFrame) -> DataFrame:
    nearest_agg = F.min(struct("distance", "source_id")).alias("best")
    nearest = paths.groupBy(*_NODE_COLUMN_KEY).agg(nearest_agg)
    return nearest.select(*_NODE_COLUMN_KEY, "best.source_id", "best.distance")


def _count_two_hop_paths(hops: DataFrame) -> float:
    """Count two-hop paths from node degrees without enumerating them."""
    in_degrees = (
        hops.groupBy("project_name", "child_id").count().toDF(*NODE_KEY, "arriving")
    )
    degrees = hops.groupBy(*NODE_KEY).count().join(in_degrees, list(NODE_KEY))
    return degrees.selectExpr("coalesce(sum(double(arriving) * count), 0)").first()[0]


def _build_two_hop_edges(hops: DataFrame) -> DataFrame:
    first_hop = hops.withColumnsRenamed({"unique_id": "start_id", "child_id": "via_id"})
    second_hop = hops.withColumnRenamed("unique_id", "via_id")
    paths = tiled_join(first_hop, second_hop, ["project_name", "via_id"])
    return paths.selectExpr(
        "project_name", "start_id AS unique_id", "child_id"
    ).distinct()
