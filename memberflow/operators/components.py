"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations is logarithmic in the path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from memberflow.operators.joins import with_group_totals
from memberflow.workspace import WorkingTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (high, low), with high > low, to one edge from each node to its component's root.

    The root is the component's minimum node and has no row of its own.
    """
    table = WorkingTable(edges.sparkSession, "edges")
    edges = table.write(edges.distinct())
    while not _is_star_forest(edges):
        edges = table.write(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    node_flags = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND min(neighbour) < node AS tangled"))
    )
    return node_flags.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), "node", "neighbour", lowest=(F.min, "neighbour")
    )
    return neighbours.filter("neighbour > node").selectExpr(
        "neighbour AS high", "least(lowest, node) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_totals(edges, "high", "low", lowest=(F.min, "low"))
    return smaller_neighbours.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
