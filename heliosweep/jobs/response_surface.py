"""Fit, save and apply polynomial response surfaces (closed-form surrogate models)."""

from collections import Counter
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from heliosweep.functions.sql import quoted, explode_records, text
from heliosweep.models.polynomial import (
    Polynomial,
    build_pipeline_model,
    fit_polynomials,
)
from heliosweep.operators.features import FeatureTransform
from heliosweep.operators.metrics import regression_metrics
from heliosweep.operators.splits import with_split
from heliosweep.runtime import run_concurrently, ensure_min_partitions
from heliosweep.schema import get_target_columns
from heliosweep.sources.store import Store


def fit_surfaces(
    clean_df: DataFrame, parameters: Sequence[str], store: Store, degree: int = 3
) -> DataFrame:
    """Fit each target on the scaled training features, and return the saved ``pipeline``'s predictions for all runs.

    Also writes the feature transform (``features``), each target's ``terms``, and the test set errors (``metrics``).
    """
    runs_df = with_split(clean_df)
    targets = get_target_columns(clean_df)
    transform = FeatureTransform.fit(runs_df, parameters, scale_on="split = 'train'")
    feature_cols = [
        f"z{i}"
        for i, feature in enumerate(transform.features, 1)
        if feature.mean is not None
    ]
    runs_df = ensure_min_partitions(
        runs_df.select("run_id", "split", *map(quoted, parameters), *targets)
    )
    polynomials = fit_polynomials(
        transform.apply(runs_df.filter("split = 'train'")),
        feature_cols,
        targets,
        degree,
    )

    pipeline, *_ = run_concurrently(
        store.spark,
        [
            partial(
                store.write_pipeline,
                "pipeline",
                build_pipeline_model(transform, polynomials),
            ),
            partial(store.write, "features", transform.to_frame(store.spark)),
            partial(
                store.write,
                "terms",
                store.spark.createDataFrame(_build_terms_table(polynomials)).coalesce(
                    1
                ),
                "csv",
            ),
        ],
    )
    store.write(
        "metrics",
        regression_metrics(
            _predict_vs_actual(pipeline, runs_df.filter("split = 'test'")), ["target"]
        ),
        "json",
    )
    return _predict_vs_actual(pipeline, runs_df)


def _predict_vs_actual(pipeline: PipelineModel, runs_df: DataFrame) -> DataFrame:
    records = (
        {"target": text(name), "actual": name, "predicted": f"predicted_{name}"}
        for name in get_target_columns(runs_df)
    )
    predictions_df = pipeline.transform(runs_df).selectExpr(
        "run_id", "split", explode_records(records)
    )
    return predictions_df.select("run_id", "target", "split", "actual", "predicted")


def _build_terms_table(polynomials: dict[str, Polynomial]) -> pa.Table:
    """Build a table with one row per target and polynomial term, formatting terms like ``z1^2*z4``."""
    rows = [
        {
            "target": target,
            "term": "*".join(
                name if power == 1 else f"{name}^{power}"
                for name, power in Counter(term).items()
            )
            or "1",
            "degree": len(term),
            "coefficient": coefficient,
        }
        for target, polynomial in polynomials.items()
        for term, coefficient in polynomial.coefficients.items()
    ]
    column_types = {
        "target": pa.string(),
        "term": pa.string(),
        "degree": pa.int32(),
        "coefficient": pa.float64(),
    }
    return pa.Table.from_pylist(rows, pa.schema(column_types))
