"""Graph traversal operators for chains of any length.

Both operators need a number of iterations that is logarithmic in the chain length. Each iteration is checkpointed
to shared storage until the next replaces it, so query plans stay short and losing an executor only requires
recomputing part of one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, greatest, least, lit

from tallyflow.operators.joins import join_on
from tallyflow.storage import RollingCheckpoint


def follow_links(links: DataFrame, source: str, target: str) -> DataFrame:
    """Return each source `node`, the `end` of its chain, and the number of `hops` to reach it.

    Each source must have exactly one outgoing edge. `end` and `hops` are null if the chain leads into a cycle.

    Uses pointer jumping, which doubles the distance covered on each iteration. Every unresolved acyclic chain
    has a node that resolves in the current iteration, so once an iteration resolves none, only cycles remain.
    """
    edges = links.select(
        col(source).alias("node"), col(target).alias("end"), expr("1L AS hops")
    )
    source_nodes = edges.select(col("node").alias("end"), lit(True).alias("goes_on"))
    checkpoint = RollingCheckpoint("links")
    paths = checkpoint.store(
        join_on(edges, source_nodes, ["end"], "left").selectExpr(
            "node", "end", "hops", "goes_on IS NULL AS arrived"
        )
    )
    unresolved_count = paths.filter("NOT arrived").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_paths = paths.selectExpr(
            "node AS end", "end AS next_end", "hops AS next_hops", "arrived AS arrives"
        )
        extended_paths = (
            paths.filter("NOT arrived")
            .join(next_paths, "end")
            .selectExpr(
                "node",
                "next_end AS end",
                "hops + next_hops AS hops",
                "arrives AS arrived",
            )
        )
        paths = checkpoint.store(paths.filter("arrived").unionByName(extended_paths))
        unresolved_count, previous_count = (
            paths.filter("NOT arrived").count(),
            unresolved_count,
        )
    return paths.selectExpr(
        "node", "if(arrived, end, NULL) AS end", "if(arrived, hops, NULL) AS hops"
    )


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Return each linked `node` with its `component`, the smallest node ID in its connected component.

    The smallest node of each component is omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
    and a high-degree node's neighbours are reduced to their minimum on the map side instead of being collected.
    """
    edges = links.filter(col(one) != col(other)).select(
        greatest(one, other).alias("high"), least(one, other).alias("low")
    )
    checkpoint = RollingCheckpoint("components")
    while True:
        edges = checkpoint.store(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that node's smallest neighbour, if it has a smaller one."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    return (
        join_on(edges, parents, ["low"], "left")
        .groupBy("high", coalesce("parent", "low").alias("low"))
        .agg(bool_or(col("parent").isNotNull()).alias("moved"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    return join_on(edges, parents, ["high"]).selectExpr(
        "if(low = parent, high, low) AS high",
        "parent AS low",
        "moved OR low != parent AS moved",
    )
