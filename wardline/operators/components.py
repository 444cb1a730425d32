"""Connected components of a large undirected graph, as DataFrame rounds.

Implements the alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a few
aggregations and joins keyed by node, so no node's neighbourhood is ever gathered into
one task or the driver; the minimum per node is a pre-aggregated ``groupBy``. Edges are
kept normalised as ``(a, b)`` with ``a > b``. The loop stops once the edges form a star
forest (every node has at most one edge to a smaller node, and that node has none),
at which point each component is one star whose centre is its smallest node.

Lineage is cut with reliable ``checkpoint()`` every round, so a lost executor costs at
most one round of recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import checkpoint_root


def _normalise(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")
    ).where(F.col("a") != F.col("b")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m")
    )
    # A null-safe condition makes Spark shuffle both sides for this join, so it can split a hub's partition.
    larger = both.where(F.col("v") > F.col("u")).withColumnRenamed("u", "hub")
    pairs = larger.join(smallest, F.col("hub").eqNullSafe(F.col("u"))).select(
        F.col("v").alias("x"), F.col("m").alias("y")
    )
    return _normalise(pairs)


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    to_min = edges.withColumnRenamed("a", "hub").join(smallest, F.col("hub").eqNullSafe(F.col("a"))).select(F.col("b").alias("x"), F.col("m").alias("y"))
    own = smallest.select(F.col("a").alias("x"), F.col("m").alias("y"))
    return _normalise(to_min.unionByName(own))


def is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one edge down and edge targets have none.

    One aggregation per node over both edge ends answers both questions in one job.
    """
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("down"), F.lit(0).alias("target")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("down"), F.lit(1).alias("target"))
    )
    per_node = ends.groupBy("n").agg(F.sum("down").alias("down"), F.max("target").alias("target"))
    offending = per_node.where((F.col("down") > 1) | ((F.col("down") > 0) & (F.col("target") > 0)))
    return offending.limit(1).count() == 0


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(node, component)`` for every node; the component id is its smallest node.

    ``nodes`` has a ``node`` column; ``pairs`` has ``x`` and ``y`` node columns.
    """
    checkpoint_root(nodes.sparkSession)
    edges = _normalise(pairs).checkpoint(eager=True)
    while not is_star_forest(edges):
        edges = small_star(large_star(edges)).checkpoint(eager=True)
    centre = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.select("node").distinct().join(centre, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
