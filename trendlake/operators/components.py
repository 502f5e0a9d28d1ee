"""Connected components of an undirected graph.

Every step is an aggregation or an equi-join, so no task holds a node's full adjacency list. The
state is checkpointed to shared storage after each iteration, which truncates the lineage and
lets the job recover from executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.relational import null_safe_join, aliased_exprs
from trendlake.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's root (the minimum node) as ``parent``.

    ``input_edges`` has two columns of the same type. The algorithm alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC
    2014). The number of iterations grows logarithmically with path length.
    """
    edges = _materialize_edges(
        input_edges.toDF("a", "b").selectExpr(
            "greatest(a, b) node", "least(a, b) parent"
        )
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.where("node <> parent").distinct(), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum of its parent and that parent's neighbours."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = null_safe_join(edges, grandparents, ["parent"], "left")
    return joined.selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(*aliased_exprs(lowest="min(parent)"))
    joined = null_safe_join(edges, min_parents, ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, parent) AS (node, parent)"
    )
    conflict_flags = endpoints.groupBy("node").agg(
        *aliased_exprs(unsettled="min(parent) <> max(parent)")
    )
    return conflict_flags.where("unsettled").isEmpty()
