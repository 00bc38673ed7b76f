"""Identity resolution: group cookie ids that share sessions into visitors.

The groups are connected components, found by the alternating large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of any length converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from clicksieve.operators.skew import with_group_aggregates
from clicksieve.sources.storage import materialize, create_scratch_folder
from clicksieve.sources.tables import overwrite


def visitor_identity_groups(events: DataFrame) -> DataFrame:
    """Map each cookie id to the minimum id in its group, with the group's cookie id and event counts."""
    roots = connected_components(_build_session_edges(events)).toDF(
        "user_pseudo_id", "root"
    )
    members = (
        events.groupBy("user_pseudo_id")
        .agg(count("*").alias("records"))
        .join(roots, "user_pseudo_id", "left")
        .select(
            "user_pseudo_id",
            coalesce("root", "user_pseudo_id").alias("visitor_id"),
            "records",
        )
    )
    return with_group_aggregates(
        materialize(members, "visitors"),
        ["visitor_id"],
        count("*").alias("group_size"),
        F.sum("records").alias("group_records"),
        spread_by="user_pseudo_id",
    ).select("user_pseudo_id", "visitor_id", "group_size", "group_records")


def _build_session_edges(events: DataFrame) -> DataFrame:
    """Build an edge from each cookie id to the minimum cookie id in its session, avoiding all-pairs edges."""
    members = events.filter(col("session_id").isNotNull()).selectExpr(
        "session_id", "user_pseudo_id AS high"
    )
    edges = with_group_aggregates(
        members.distinct(),
        ["session_id"],
        F.min("high").alias("low"),
        count("*").alias("members"),
        having=col("members") > 1,
        spread_by="high",
    )
    return edges.filter("high > low").select("high", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``high``, ``low``) edges to one edge from each non-root node to its component's minimum node."""
    scratch_dir = create_scratch_folder(edges.sparkSession, "links")
    # Each iteration reads only the previous one's output, so alternate between two checkpoint tables.
    for table_name in cycle(("even", "odd")):
        edges = overwrite(edges.distinct(), f"{scratch_dir}/{table_name}")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbourhoods = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        F.min("neighbour").alias("lowest"),
        spread_by="neighbour",
    )
    return neighbourhoods.filter("neighbour > node").selectExpr(
        "neighbour AS high", "least(node, lowest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbourhoods = with_group_aggregates(
        edges, ["high"], F.min("low").alias("lowest"), spread_by="low"
    )
    return neighbourhoods.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(neighbour < node) AS inner"))
    )
    return nodes.filter(col("inner")).isEmpty()
