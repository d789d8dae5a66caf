"""Fixed-point solver for value = base + weighted sum of neighbour values, as used for random walks on graphs.

A step is one join and aggregation; a round is several steps and one write. Plain iteration converges
slowly when walks stay in cycles for long, as with bot traffic. Each round therefore starts from the
combination of earlier results that minimises the residual, computed from a few global sums. See Walker and Ni,
"Anderson Acceleration for Fixed-Point Iterations", 2011.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import aggregate, col, expr, from_json, lit, zip_with

from memberflow.errors import ConvergenceError
from memberflow.operators.joins import LookupTable, shuffle_partitions
from memberflow.workspace import WorkingTable

_STEPS_PER_ROUND = 8

# Maximum rounds of history kept per node, at two doubles per round.
_MAX_HISTORY = 100

# Approximate number of outgoing edges per salt bucket for a hub (a node with high out-degree).
_EDGES_PER_SALT = 100_000


def solve_fixed_point(
    edges: DataFrame,
    base: DataFrame,
    *,
    tolerance: float = 1e-11,
    max_rounds: int = 2000,
) -> DataFrame:
    """Return (node, value) such that value(target) = base(target) + sum(weight * value(source)).

    `edges` has (source, target, weight) and `base` has (node, value) for every node. Weights and values
    must be non-negative, and walk weights must decay to zero. Nodes that no base value reaches stay at
    exactly 0. Iteration stops when every value's relative change is at most `tolerance`.

    Edges are partitioned, sorted and cached once, so each step shuffles only the values: once, or
    twice if there are hubs to salt. Lost cache partitions are recomputed from a table in shared
    storage.
    """
    hub_table, edge_table, node_table = (
        WorkingTable(base.sparkSession, name) for name in ("hubs", "edges", "nodes")
    )
    salt_counts = edges.groupBy(expr("source AS node")).agg(
        expr(f"count(*) DIV {_EDGES_PER_SALT} + 1 AS salts")
    )
    hubs = hub_table.write(salt_counts.filter("salts > 1"))
    hub_lookup = LookupTable(hubs, ["node"])

    def with_salt_count(df: DataFrame, node_col: str) -> DataFrame:
        return hub_lookup.join_to(df.withColumn("node", col(node_col)), "left").fillna(
            1, ["salts"]
        )

    salted = with_salt_count(edges, "source").selectExpr(
        *edges.columns, "pmod(xxhash64(target), salts) AS salt"
    )
    staged_edges = edge_table.write(with_salt_count(salted, "target").drop("node"))
    nodes = node_table.write(
        with_salt_count(base, "node").select("node", "value", "salts")
    )

    # Without a salt in the join key, each step's output is already partitioned for the next join.
    join_keys = ["source"] if hubs.isEmpty() else ["source", "salt"]
    staged_edges = staged_edges.select(*join_keys, "target", "weight", "salts")
    staged_edges = (
        staged_edges.repartition(shuffle_partitions(staged_edges), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        # The planner only knows the partitioning of a cache once it is materialized.
        staged_edges.count()
        return _iterate(nodes, staged_edges, node_table, tolerance, max_rounds)
    finally:
        staged_edges.unpersist()
        hub_table.remove()
        edge_table.remove()


def _iterate(
    nodes: DataFrame,
    edges: DataFrame,
    state_table: WorkingTable,
    tolerance: float,
    max_rounds: int,
) -> DataFrame:
    # The base values contribute the same amount in every round, equal to the result of the first round.
    base_contributions = nodes
    for _ in range(_STEPS_PER_ROUND - 1):
        base_contributions = _sum_by_node(
            _propagate_values(base_contributions, edges).union(nodes)
        )
    empty_history = (
        "CAST(array() AS array<struct<value: double, change: double>>) AS history"
    )
    state = state_table.write(
        base_contributions.selectExpr(
            "*", "value AS gain", "value AS change", empty_history
        )
    )

    gram_matrix = np.empty((0, 0))
    coefficients = np.empty(0)
    for round_number in range(1, max_rounds):
        depth, observation = min(round_number, _MAX_HISTORY), Observation()
        state = state_table.write(
            _run_round(state, coefficients, edges).observe(
                observation, *_convergence_aggregates(depth, tolerance)
            )
        )
        if not (metrics := observation.get)["unsettled"]:
            return state.selectExpr("node", "greatest(value, 0D) AS value")
        gram_matrix = np.pad(gram_matrix, (1, 0))[:depth, :depth]
        gram_matrix[0] = gram_matrix[:, 0] = [
            metrics[f"newest{lag}"] for lag in range(depth)
        ]
        coefficients = _solve_least_squares(
            gram_matrix, np.array([metrics[f"change{lag}"] for lag in range(depth)])
        )
    raise ConvergenceError(f"values still change after {max_rounds} rounds")


def _propagate_values(values: DataFrame, edges: DataFrame) -> DataFrame:
    salt_exprs = (
        ["explode(sequence(0, salts - 1)) AS salt"] if "salt" in edges.columns else []
    )
    source_values = values.selectExpr("value", "node AS source", *salt_exprs)
    joined = source_values.join(edges.hint("merge"), source_values.columns[1:])
    return joined.selectExpr("target AS node", "weight * value AS value", "salts")


def _sum_by_node(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("node").agg(
        expr("sum(value) AS value"), expr("max(salts) AS salts")
    )


def _run_round(
    state: DataFrame, coefficients: np.ndarray, edges: DataFrame
) -> DataFrame:
    """Run one round. `history` holds the round-to-round deltas of `value` and the residual, `change`."""
    coefficient_array = from_json(lit(str(coefficients.tolist())), "array<double>")
    terms = zip_with(
        "history.value",
        coefficient_array,
        lambda delta, coefficient: delta * coefficient,
    )
    state = state.withColumn(
        "start", aggregate(terms, col("value"), lambda acc, term: acc - term)
    )

    values = state.selectExpr("node", "start AS value", "salts")
    for _ in range(_STEPS_PER_ROUND):
        values = _sum_by_node(_propagate_values(values, edges))

    latest_deltas = (
        "struct(reached - value AS value, reached - start - change AS change)"
    )
    history = (
        f"slice(array_prepend(history, {latest_deltas}), 1, {_MAX_HISTORY}) AS history"
    )
    return (
        state.join(values.selectExpr("node", "value AS carried"), "node", "left")
        .withColumn("reached", expr("gain + coalesce(carried, 0D)"))
        .selectExpr(
            "node",
            "salts",
            "gain",
            history,
            "reached AS value",
            "reached - start AS change",
        )
    )


def _convergence_aggregates(depth: int, tolerance: float) -> list[Column]:
    """Build the unconverged node count and each residual delta's dot products with the latest delta and the residual."""
    agg_exprs = [f"count_if(abs(change) > {tolerance}D * abs(value)) AS unsettled"]
    for lag in range(depth):
        agg_exprs.append(
            f"sum(history[{lag}].change * history[0].change) AS newest{lag}"
        )
        agg_exprs.append(f"sum(history[{lag}].change * change) AS change{lag}")
    return list(map(expr, agg_exprs))


def _solve_least_squares(gram_matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations with diagonal scaling, since early residuals are much larger than later ones."""
    scale = np.sqrt(np.where(gram_matrix.diagonal() > 0, gram_matrix.diagonal(), 1))
    return np.linalg.lstsq(gram_matrix / np.outer(scale, scale), rhs / scale)[0] / scale
