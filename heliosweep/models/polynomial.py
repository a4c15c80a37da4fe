"""Polynomial response surfaces: single-pass least squares fitting, and a Spark ML pipeline of SQL expressions.

The normal equations XᵀXβ = Xᵀy are accumulated as the triangular QR factor R with RᵀR = [X y]ᵀ[X y]. Partial R factors
can be merged like sums, by stacking and refactoring (TSQR; Demmel, Grigori, Hoemmen and Langou, 2012), without squaring
the condition number. This matters on grids, where the cube of a three-valued feature is collinear with its lower powers.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from heliosweep.functions.sql import double
from heliosweep.operators.features import FeatureTransform
from heliosweep.runtime import ship_package

_ROWS_PER_BATCH = 2_048
# Singular values below this fraction of the largest are rounding errors and are treated as zero.
_RANK_TOLERANCE = 1e-11

# The features of a monomial, in order and with repeats. The constant term is the empty tuple.
type Term = tuple[str, ...]


@dataclass(frozen=True)
class Polynomial:
    """A fitted polynomial. ``coefficients`` has every term up to its degree, or is empty if the target is all null."""

    coefficients: Mapping[Term, float]

    def formula(self) -> str:
        """Return the SQL expression in Horner form, which needs one multiplication per term."""
        children = defaultdict(list)
        for term in filter(None, self.coefficients):
            children[term[:-1]].append(term)

        def build_expr(term: Term) -> str:
            products = (
                f"{child[-1]} * ({build_expr(child)})" for child in children[term]
            )
            return " + ".join([double(self.coefficients.get(term)), *products])

        return build_expr(())


def fit_polynomials(
    df: DataFrame, features: Sequence[str], targets: Sequence[str], degree: int
) -> dict[str, Polynomial]:
    """Fit a least squares polynomial for each target, using the rows where that target is not null.

    Features must not be null. If the fit is rank deficient, a solution with small coefficients is chosen.
    """
    if degree < 0:
        raise ValueError(f"A degree cannot be negative; got {degree}")
    terms = [
        term
        for size in range(degree + 1)
        for term in itertools.combinations_with_replacement(features, size)
    ]
    shape = (len(targets), len(terms) + 1, len(terms) + 1)

    def factor_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"triangles": [_compute_r_factors(batches, terms, targets).tobytes()]}
        )

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.concatenate([left, right], axis=1), "r")

    ship_package(df.sparkSession)
    factors_df = df.select(*features, *targets).mapInArrow(
        factor_partition, "triangles binary"
    )
    factors_rdd = factors_df.rdd.map(
        lambda row: np.frombuffer(row.triangles).reshape(shape)
    )
    r_factors = factors_rdd.treeAggregate(np.zeros(shape), merge, merge, depth=3)
    return {
        target: Polynomial(dict(zip(terms, _solve_least_squares(r_factor))))
        for target, r_factor in zip(targets, r_factors)
    }


def build_pipeline_model(
    transform: FeatureTransform, polynomials: Mapping[str, Polynomial]
) -> PipelineModel:
    """Build a pipeline from raw parameters to ``predicted_<target>``. It loads in any Spark session and supports streaming."""
    fitted_features = {
        i: feature
        for i, feature in enumerate(transform.features, 1)
        if feature.mean is not None
    }
    stages = (
        {f"x{i}": feature.filled for i, feature in fitted_features.items()},
        # Scaled features are never null; coalesce marks them non-nullable, which avoids hundreds of null checks.
        {
            f"z{i}": f"coalesce({feature.scaled(f'x{i}')}, 0D)"
            for i, feature in fitted_features.items()
        },
        {
            f"predicted_{target}": polynomial.formula()
            for target, polynomial in polynomials.items()
        },
    )
    select_lists = (
        ", ".join(["*", *(f"{sql} AS {name}" for name, sql in stage.items())])
        for stage in stages
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT {columns} FROM __THIS__")
            for columns in select_lists
        ]
    )


def _compute_r_factors(
    batches: Iterator[pa.RecordBatch], terms: list[Term], targets: Sequence[str]
) -> np.ndarray:
    """Compute one partition's R factor per target. Rows with the same null mask are factored once for all their targets."""
    width = len(terms) + len(targets)
    factors_by_mask = {}
    for batch in batches:
        for rows in (
            batch.slice(start, _ROWS_PER_BATCH)
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            products = {(): np.ones(len(rows))}
            for term in terms[1:]:
                products[term] = products[term[:-1]] * rows[term[-1]].to_numpy()
            values = np.column_stack(
                [rows[target].to_numpy(zero_copy_only=False) for target in targets]
            )
            design = np.column_stack([*products.values(), np.nan_to_num(values)])
            null_masks, mask_ids = np.unique(
                np.isnan(values), axis=0, return_inverse=True
            )
            for mask_id, null_mask in enumerate(map(tuple, null_masks)):
                previous = factors_by_mask.get(null_mask, np.empty((0, width)))
                factors_by_mask[null_mask] = np.linalg.qr(
                    np.vstack([previous, design[mask_ids == mask_id]]), "r"
                )

    def merge_target_factors(index: int) -> np.ndarray:
        stacked = np.vstack(
            [
                np.zeros((width, width)),
                *(
                    factor
                    for null_mask, factor in factors_by_mask.items()
                    if not null_mask[index]
                ),
            ]
        )
        return np.linalg.qr(stacked[:, [*range(len(terms)), len(terms) + index]], "r")

    return np.array([merge_target_factors(index) for index in range(len(targets))])


def _solve_least_squares(r_factor: np.ndarray) -> list[float]:
    """Solve for the coefficients. Column norms are capped at the intercept's so that outliers do not determine the rank."""
    norms = np.linalg.norm(r_factor[:, :-1], axis=0)
    if not norms[0]:
        return []
    scales = np.maximum(norms, norms[0])
    return (
        np.linalg.lstsq(r_factor[:, :-1] / scales, r_factor[:, -1], _RANK_TOLERANCE)[0]
        / scales
    ).tolist()
