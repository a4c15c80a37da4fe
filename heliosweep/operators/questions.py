"""Hill climbing on objective functions that require a distributed job to evaluate.

The solver is cheap and deterministic, so each problem's task replays it from the start against cached evaluations
until it hits a cache miss. The pending points of all problems are then evaluated in one batch job. The same solver
can therefore run inside a task or across a cluster, and all its state is stored in a table.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliosweep.operators.kernels import (
    Columns,
    apply_grouped_kernel,
    build_output_schema,
)
from heliosweep.runtime import materialise, parallelism

# Evaluation callback: maps a matrix with one row per point to a matrix with one row of results per point.
type Ask = Callable[[np.ndarray], np.ndarray]


class _PendingEvaluation(Exception):
    def __init__(self, points: np.ndarray):
        self.points = points


def solve_with_batched_evaluations(
    problems: DataFrame,
    keys: list[str],
    solve: Callable[[pa.Table, Ask], np.ndarray],
    evaluate_batch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``point`` found by ``solve(rows, evaluate)`` and its ``answer`` for each group of ``problems``.

    ``evaluate_batch`` takes rows with the keys, a zero-based ``position`` and a ``point``, and adds the evaluation
    result as the array column ``answer``.
    """

    def replay_solver(problem: pa.Table, evaluations: pa.Table) -> Columns:
        cache = dict(
            zip(
                map(tuple, evaluations["point"].to_pylist()),
                evaluations["answer"].to_pylist(),
            )
        )

        def evaluate(points: np.ndarray) -> np.ndarray:
            requested = list(map(tuple, points.tolist()))
            if missing := sorted(set(requested) - cache.keys()):
                raise _PendingEvaluation(np.array(missing, dtype=float))
            return np.array([cache[point] for point in requested])

        try:
            point = solve(problem, evaluate)
            return {"position": 0, "point": [point], "answer": evaluate(point[None])}
        except _PendingEvaluation as pending:
            return {
                "position": range(len(pending.points)),
                "point": pending.points,
                "answer": None,
            }

    schema = build_output_schema(
        problems, keys, "position bigint, point array<double>, answer array<double>"
    )
    problems, evaluations = materialise(
        problems
    ), problems.sparkSession.createDataFrame([], schema).limit(0)
    while True:
        results = materialise(
            apply_grouped_kernel(
                [problems, evaluations],
                keys,
                replay_solver,
                schema,
                parallelism(problems),
            )
        )
        if (pending := results.filter("answer IS NULL").drop("answer")).isEmpty():
            return results.drop("position")
        evaluations = materialise(
            evaluations.union(evaluate_batch(pending).select(*schema.names)).hint(
                "rebalance"
            )
        )
