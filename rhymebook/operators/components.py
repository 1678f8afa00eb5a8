"""Connected components of a large graph as an iterative DataFrame job.

The job alternates the Large-Star and Small-Star operations of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which reach
a fixpoint in O(log^2 n) rounds whatever the node order; plain minimum-label
propagation can need as many rounds as the graph's diameter. Edges are kept
as (x, y) with x > y. Large-Star links every larger neighbour of a node to
the node's smallest neighbour; Small-Star links a node and its smaller
neighbours to the smallest of them. Each is an aggregation (partial ``min``)
and a join; a node with very many neighbours is a skewed join key that
adaptive execution splits. The edge set is checkpointed after every round,
so the lineage never grows with the number of rounds and a lost executor only
repeats the current round. At the fixpoint every component is a star around
its smallest node.

Groups are never expanded into all their pairs: callers that link every
member of a group connect each member to the group's smallest member
instead (a star), which gives the same components with one edge per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.plans.workspace import reliable_checkpoint


def star_edges(members: DataFrame, group: str, member: str) -> DataFrame:
    """Edges (src, dst) linking each member of a group to the group's smallest member."""
    smallest = members.groupBy(group).agg(F.min(member).alias("_star"))
    return (members.join(smallest, group).where(F.col(member) != F.col("_star"))
            .select(F.col(member).alias("src"), F.col("_star").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("x").alias("u"), F.col("y").alias("v")).unionByName(
        edges.select(F.col("y").alias("u"), F.col("x").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("x"), F.least(F.col("u"), F.col("m")).alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("x").agg(F.min("y").alias("m"))
    neighbours = (edges.join(smallest, "x").where(F.col("y") != F.col("m"))
                  .select(F.col("y").alias("x"), F.col("m").alias("y")))
    return neighbours.unionByName(smallest.select("x", F.col("m").alias("y"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge ends at a root and every node has at most one root (one aggregation)."""
    ends = edges.select(F.col("x").alias("node"), F.lit(1).alias("as_x"), F.lit(0).alias("as_y")).unionByName(
        edges.select(F.col("y").alias("node"), F.lit(0).alias("as_x"), F.lit(1).alias("as_y")))
    per_node = ends.groupBy("node").agg(F.sum("as_x").alias("as_x"), F.sum("as_y").alias("as_y"))
    broken = per_node.where((F.col("as_x") > 1) | ((F.col("as_x") > 0) & (F.col("as_y") > 0)))
    return broken.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, edges_within_nodes: bool = False) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``, taken as
    undirected. Edges that touch a node outside ``nodes`` are ignored; pass
    ``edges_within_nodes`` when every edge is known to join two nodes, to skip
    that filter. Returns (node, component).
    """
    nodes = nodes.select("node").distinct()
    linked = edges.where(F.col("src") != F.col("dst"))
    if not edges_within_nodes:
        linked = (linked.join(nodes.withColumnRenamed("node", "src"), "src", "left_semi")
                  .join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi"))
    forest = reliable_checkpoint(linked.select(F.greatest("src", "dst").alias("x"),
                                               F.least("src", "dst").alias("y")).distinct())
    while not _is_star_forest(forest):
        forest = reliable_checkpoint(_small_star(_large_star(forest)))
    roots = forest.select(F.col("x").alias("node"), F.col("y").alias("component"))
    return (nodes.join(roots, "node", "left")
            .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component")))


def with_component_sizes(labels: DataFrame, size_name: str) -> DataFrame:
    """Add the number of nodes in each node's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias(size_name))
    return labels.join(sizes, "component")
