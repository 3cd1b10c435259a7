"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a high-degree node's neighbours are only aggregated with `min`, never
collected into a list.
"""

from pyspark.sql import DataFrame

from fondsmith.operators.execution import delete_checkpoint, save_step
from fondsmith.operators.frames import lookup_join, project, summarise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id in its connected component.

    Args:
        edges: Undirected edges between nodes `a` and `b`.

    Returns:
        `node` and `component` for every node except the smallest in each component.
    """
    oriented_edges = project(
        edges.filter("a <> b"), high="greatest(a, b)", low="least(a, b)"
    )
    current_edges = save_step(oriented_edges.distinct())
    while True:
        prev_edges = current_edges
        next_edges = _small_star(_large_star(current_edges))
        current_edges = save_step(
            summarise(next_edges, "high", "low", moved="bool_or(moved)")
        )
        delete_checkpoint(prev_edges)
        if current_edges.filter("moved").isEmpty():
            return project(current_edges, node="high", component="low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = summarise(edges, "high", smallest="min(low)").withColumnRenamed(
        "high", "low"
    )
    return project(
        lookup_join(edges, min_neighbours, "low"),
        "high",
        low="coalesce(smallest, low)",
        moved="smallest IS NOT NULL",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    return project(
        lookup_join(edges, summarise(edges, "high", smallest="min(low)"), "high"),
        high="if(low = smallest, high, low)",
        low="smallest",
        moved="moved OR low <> smallest",
    )
