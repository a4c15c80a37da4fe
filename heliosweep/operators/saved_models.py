"""Batch inference with pretrained tree models stored in a ``model_trees`` table."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from heliosweep.functions.numbers import finite_or_null
from heliosweep.functions.sql import array, named, quoted, text
from heliosweep.models.shapley import Explainer, feature_pairs
from heliosweep.models.trees import predict_sum, read_trees
from heliosweep.operators.attribution import attribution_names, attributions_of
from heliosweep.operators.kernels import (
    Columns,
    table_to_columns,
    column_to_matrix,
    build_output_schema,
    to_arrow_table,
)
from heliosweep.operators.slices import GroupSlices
from heliosweep.runtime import BROADCAST_ROWS, ship_package
from heliosweep.schema import PARAMETERS, TARGETS

# Lower bound on the node budget per bundle of trees, regardless of the broadcast limit.
_MIN_BUNDLE_SIZE = 1_000

# Takes a table of trees and a feature matrix, and yields sets of output columns for the matrix's rows.
type _Scorer = Callable[[pa.Table, np.ndarray], Iterator[Columns]]


class SavedModels:
    """Pretrained tree ensembles, one per target and family, that take raw parameter values as features."""

    def __init__(self, model_trees: DataFrame, parameters: Sequence[str] = PARAMETERS):
        ship_package(model_trees.sparkSession)
        self._parameters = list(parameters)
        feature_names = array(map(text, parameters))
        self._trees = model_trees.select(
            "target",
            "family",
            *named(
                tree_no="tree_id",
                feature=f"transform(nodes, n -> int(coalesce(array_position({feature_names}, n.feature), 0)) - 1)",
                left="transform(nodes, n -> coalesce(n.left_child, -1))",
                right="transform(nodes, n -> coalesce(n.right_child, -1))",
                value="transform(nodes, n -> coalesce(n.threshold, weight * n.leaf_value))",
                cover="transform(nodes, n -> double(n.cover))",
            ),
        )

    def predict(
        self, df: DataFrame, kept: Sequence[str], targets: Sequence[str] = TARGETS
    ) -> DataFrame:
        """Return a ``pred_<target>`` column for each target, per row and ``family``.

        ``kept`` lists the passthrough columns, starting with the row ID.
        """

        def scorer(trees: pa.Table, x: np.ndarray) -> Iterator[Columns]:
            for family, family_trees in _group_trees_by(trees, "family").items():
                models = _group_trees_by(family_trees, "target")
                predictions = {
                    f"pred_{t}": predict_sum(models[t], x) if t in models else None
                    for t in targets
                }
                yield {"family": family, **predictions}

        return self._score(
            df, kept, scorer, "family", [f"pred_{target}" for target in targets]
        )

    def explain(self, df: DataFrame, kept: Sequence[str]) -> DataFrame:
        """Return feature attributions per row and ``target``. All trees must belong to the same family."""

        def scorer(trees: pa.Table, x: np.ndarray) -> Iterator[Columns]:
            for target, model in _group_trees_by(trees, "target").items():
                yield {"target": target, **attributions_of(model, x)}

        return self._score(
            df, kept, scorer, "target", attribution_names(len(self._parameters))
        )

    def interactions(self, df: DataFrame) -> DataFrame:
        """Return the mean and mean absolute interaction over all runs, per ``target`` and parameter pair."""
        pairs = {
            f"pair_{a}_{b}": (a, b) for a, b in feature_pairs(len(self._parameters))
        }

        def scorer(trees: pa.Table, x: np.ndarray) -> Iterator[Columns]:
            for target, model in _group_trees_by(trees, "target").items():
                effects = Explainer(list(read_trees(model)), x.shape[1]).interactions(x)
                yield {"target": target, **dict(zip(pairs, effects.T))}

        stats_expr = array(
            f"""struct({text(self._parameters[a])} AS param_a, {text(self._parameters[b])} AS param_b,
                       count(*) AS n_runs, avg({pair}) AS mean_interaction, avg(abs({pair})) AS mean_abs_interaction)"""
            for pair, (a, b) in pairs.items()
        )
        per_target = self._score(df, ["run_id"], scorer, "target", list(pairs)).groupBy(
            "target"
        )
        return per_target.agg(*named(figures=stats_expr)).selectExpr(
            "target", "inline(figures)"
        )

    @cached_property
    def _n_bundles(self) -> int:
        n_nodes = self._trees.selectExpr("coalesce(sum(size(feature)), 0)").first()[0]
        return n_nodes // max(BROADCAST_ROWS.of(self._trees), _MIN_BUNDLE_SIZE) + 1

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self._trees.sparkSession.sparkContext.broadcast(self._trees.toArrow())

    def _score(
        self,
        df: DataFrame,
        kept: Sequence[str],
        scorer: _Scorer,
        group_col: str,
        sum_cols: list[str],
    ) -> DataFrame:
        """Apply ``scorer`` to ``df``, broadcasting the trees to avoid a shuffle if the node count is small enough.

        Otherwise the trees are hashed into bundles and each row is replicated once per bundle. All outputs are
        additive over trees, so the partial results can be summed.
        """
        points = df.select(
            *kept,
            *named(
                point=array(
                    finite_or_null(f"double({quoted(p)})") for p in self._parameters
                )
            ),
        )
        schema = build_output_schema(
            points,
            kept,
            ", ".join(
                [f"{group_col} string", *(f"{name} double" for name in sum_cols)]
            ),
        )
        arrow_schema = to_arrow_schema(schema)

        def score_table(table: pa.Table, trees: pa.Table) -> pa.Table:
            results = (
                scorer(trees, column_to_matrix(table, "point"))
                if table.num_rows
                else []
            )
            result_tables = (
                to_arrow_table(table_to_columns(table) | result, arrow_schema)
                for result in results
            )
            return pa.concat_tables([arrow_schema.empty_table(), *result_tables])

        if self._n_bundles == 1:
            broadcast_trees = self._broadcast

            def score_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield from score_table(
                        pa.table(batch), broadcast_trees.value
                    ).to_batches()

            return points.mapInArrow(score_batches, schema)

        bundles = self._trees.select(
            "*", *named(bundle=f"pmod(xxhash64(tree_no), {self._n_bundles})")
        )
        replicated_points = points.select(
            "*", *named(bundle=f"explode(sequence(0L, {self._n_bundles - 1}))")
        )
        partial_scores = GroupSlices.of(replicated_points, ["bundle"]).apply(
            replicated_points,
            bundles,
            lambda table, trees: table_to_columns(score_table(table, trees)),
            schema,
            kept[0],
        )
        return partial_scores.groupBy(*kept, group_col).agg(
            *named({name: f"sum({name})" for name in sum_cols})
        )


def _group_trees_by(trees: pa.Table, column: str) -> dict[str, pa.Table]:
    return {
        value: trees.filter(pc.equal(trees[column], value))
        for value in pc.unique(trees[column]).to_pylist()
    }
