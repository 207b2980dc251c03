"""PageRank of a weighted, directed graph (Brin and Page, 1998).

Each power iteration scans all edges. To speed up convergence, the algorithm restarts every few
iterations from the linear combination of their scores that minimizes the residual. This is reduced
rank extrapolation (Sidi, 2008).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.operators.combine import union_all
from curbpulse.storage import ScratchTable, stored

_STEPS = range(1, 8)
_SCORE_DELTAS = [f"(score_{step} - score_{step - 1})" for step in _STEPS]
_INNER_PRODUCTS = ", ".join(
    f"sum({left} * {right})" for left in _SCORE_DELTAS for right in _SCORE_DELTAS
)
_LAST_SCORE = f"score_{_STEPS[-1]}"


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``out_weight``, ``in_weight`` and PageRank ``score``.

    Every edge must have a positive ``weight``. The random walk follows an edge from ``source`` to
    ``target`` with probability ``damping``; otherwise, or at a dangling node, it teleports to a
    random node. Scores sum to 1, and iteration stops once their L1 change is below ``tolerance``.
    """
    links = stored(links)
    nodes = stored(_aggregate_node_weights(links))
    if nodes.isEmpty():
        return nodes.withColumn("score", F.lit(0.0))

    transitions = stored(_moves(links, nodes, damping))
    scores = nodes.selectExpr("node", f"{1 / (1 - damping)}D AS score_0")
    checkpoint = ScratchTable()
    prev_residual = math.inf
    use_extrapolation = True
    while True:
        for step in _STEPS:
            scores = _run_power_iteration(transitions, scores, step)
        scores, metrics = checkpoint.store_with(
            scores,
            total=F.sum(_LAST_SCORE),
            moved=F.expr(f"sum(abs({_SCORE_DELTAS[-1]}))"),
            gram=F.expr(f"array({_INNER_PRODUCTS})"),
        )
        if metrics["moved"] < tolerance * metrics["total"]:
            normalized_score = (F.col(_LAST_SCORE) / metrics["total"]).alias("score")
            return nodes.join(scores.select("node", normalized_score), "node")
        # Plain power iteration guarantees this rate, so falling back to it ensures convergence.
        use_extrapolation = use_extrapolation and metrics[
            "moved"
        ] <= prev_residual * damping ** len(_STEPS)
        prev_residual = metrics["moved"]
        initial_score_sql = (
            _build_extrapolation_sql(metrics["gram"])
            if use_extrapolation
            else _LAST_SCORE
        )
        scores = scores.selectExpr("node", f"{initial_score_sql} AS score_0")


def _aggregate_node_weights(links: DataFrame) -> DataFrame:
    endpoints = [
        links.selectExpr("source AS node", "weight AS out_weight", "0 AS in_weight"),
        links.selectExpr("target AS node", "0 AS out_weight", "weight AS in_weight"),
    ]
    weight_sums = [
        F.sum(column).alias(column) for column in ("out_weight", "in_weight")
    ]
    return union_all(endpoints).groupBy("node").agg(*weight_sums)


def _moves(links: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return the damped transition probability (``chance``) from ``node`` to ``target``."""
    transitions = links.join(nodes, F.col("source") == F.col("node")).select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("chance"),
    )
    # A zero-probability self-loop keeps each node in the result and carries its earlier scores.
    return union_all(
        [transitions, nodes.selectExpr("node", "node AS target", "0D AS chance")]
    )


def _run_power_iteration(
    transitions: DataFrame, scores: DataFrame, step: int
) -> DataFrame:
    """Add the scores for ``step``. The teleport term is a constant 1, normalized at the end."""
    previous_exprs = [
        f"max(IF(node = target, score_{n}, NULL)) AS score_{n}" for n in range(step)
    ]
    next_expr = f"1 + sum(chance * score_{step - 1}) AS score_{step}"
    by_target = transitions.join(scores, "node").groupBy("target")
    return by_target.agg(*map(F.expr, [*previous_exprs, next_expr])).withColumnRenamed(
        "target", "node"
    )


def _build_extrapolation_sql(gram: list[float]) -> str:
    """Build SQL for the weighted mean of the iterates that minimizes the residual norm."""
    gram_matrix = np.reshape(gram, (len(_STEPS), -1))
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    # The deltas are nearly collinear; the ridge term keeps the system solvable if it is singular.
    cosines = gram_matrix * np.outer(scale, scale) + 1e-14 * np.eye(len(_STEPS))
    weights = scale * np.linalg.solve(cosines, scale)
    step_weights = zip(_STEPS, weights / weights.sum(), strict=True)
    return " + ".join(f"{weight}D * score_{step}" for step, weight in step_weights)
