"""Weighted PageRank of an undirected graph, with a guaranteed error bound."""

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from trendlake.operators.relational import aliased_exprs
from trendlake.scratch import materialize

_CONVERGENCE_CHECK_INTERVAL = 6
_STATE_COLUMNS = ("neighbours", "strength", "score", "past")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each node's ``score``, degree (``neighbours``) and weighted degree (``strength``).

    ``edges`` has one row per edge: two endpoints and a weight. Each iteration is a join and an
    aggregation, and the state is periodically checkpointed to shared storage. Iteration stops once
    the residuals prove that every score is within the relative ``tolerance`` of its exact value.
    """
    bidirectional_sql = "stack(2, a, b, b, a) AS (source, target)"
    directed_edges = materialize(
        edges.toDF("a", "b", "weight").selectExpr(bidirectional_sql, "weight"), "arcs"
    )
    nodes = directed_edges.groupBy(*aliased_exprs(node="source"))
    nodes = materialize(
        nodes.agg(*aliased_exprs(neighbours="count(*)", strength="sum(weight)")),
        "nodes",
    )
    node_count, total_strength = nodes.selectExpr("count(*)", "sum(strength)").first()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))

    teleport = (1 - damping) / node_count
    initial_score = col("strength") * (damping / total_strength) + teleport
    state = nodes.withColumns({"score": initial_score, "past": initial_score})
    # A null-weight self-loop carries each node's state through the aggregation. Each iteration
    # then references the previous one only once, so the query plan grows linearly.
    edges_with_loops = materialize(
        directed_edges.union(nodes.selectExpr("node", "node", "NULL")), "routes"
    )
    relaxation_factors = _chebyshev_weights(damping)

    # If every residual is at most e * (teleport + (1 - damping) * lower_bound * strength), where
    # lower_bound <= min(score / strength), then every score has a relative error of at most 2e.
    lower_bound, error = 0.0, math.inf
    while 2 * error > tolerance:
        for relaxation_factor in itertools.islice(
            relaxation_factors, _CONVERGENCE_CHECK_INTERVAL
        ):
            state = _run_iteration(
                edges_with_loops, state, teleport, damping, relaxation_factor
            )
        state = materialize(state, "page-rank")
        residual_scale = col("strength") * ((1 - damping) * lower_bound) + teleport
        error, min_score_ratio = state.select(
            F.max(expr("abs(stepped - past)") / residual_scale),
            expr("min(past / strength)"),
        ).first()
        lower_bound = max(lower_bound, min_score_ratio / (1 + 2 * error))
    return state.selectExpr(*nodes.columns, "stepped AS score")


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the over-relaxation factor for each iteration.

    An undirected graph's transition matrix has real eigenvalues, so Chebyshev acceleration applies
    (Golub and Varga, 1961). It needs about a third as many iterations as plain power iteration.
    """
    yield 1.0
    relaxation_factor = 2.0
    while True:
        relaxation_factor = 1 / (1 - damping**2 * relaxation_factor / 4)
        yield relaxation_factor


def _run_iteration(
    edges: DataFrame,
    state: DataFrame,
    teleport: float,
    damping: float,
    relaxation_factor: float,
) -> DataFrame:
    """Update ``score``, keeping the old one as ``past`` and the unaccelerated as ``stepped``."""
    # Joining with <=> also shuffles the state, which lets Spark split a hub's skewed partition.
    messages = edges.join(state, expr("source <=> node"))
    aggregated = messages.groupBy("target").agg(
        *aliased_exprs(
            stepped=f"{teleport!r}D + {damping!r}D * sum(score * weight / strength)",
            **{
                name: f"max(if(weight IS NULL, {name}, NULL))"
                for name in _STATE_COLUMNS
            },
        )
    )
    return aggregated.selectExpr(
        "target AS node",
        "neighbours",
        "strength",
        "stepped",
        f"past + {relaxation_factor:.3f}D * (stepped - past) AS score",
        "score AS past",
    )
