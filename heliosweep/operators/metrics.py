"""Regression metrics, aggregation across folds, and model selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.functions.sql import array, named, text

# Aggregates over ``actual`` and ``predicted``. R^2 is 1 - SSE/SST, or null if the actual values are all equal.
METRIC_EXPRS = {
    "r2": "if(min(actual) < max(actual), 1 - try_divide(avg(pow(actual - predicted, 2)), var_pop(actual)), NULL)",
    "rmse": "sqrt(avg(pow(actual - predicted, 2)))",
    "mae": "avg(abs(actual - predicted))",
}

# Tie-break order for models with equal scores. Unlisted models come last, sorted by name.
_PREFERRED_MODELS = ("forest", "boosted")


def regression_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs``, ``r2``, ``rmse`` and ``mae`` per group, ignoring rows where either value is null."""
    non_null_df = predictions.filter("actual IS NOT NULL AND predicted IS NOT NULL")
    return non_null_df.groupBy(*keys).agg(
        *named({"n_pairs": "count(*)", **METRIC_EXPRS})
    )


def summarise_folds(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation of per-fold metrics, weighting folds equally."""
    return metrics.groupBy(*keys).agg(
        *named(
            n_folds="count(*)",
            r2_mean="avg(r2)",
            r2_std="stddev_pop(r2)",
            rmse_mean="avg(rmse)",
            rmse_std="stddev_pop(rmse)",
            mae_mean="avg(mae)",
        )
    )


def with_best_model_flag(
    summary: DataFrame, model_col: str, score_col: str
) -> DataFrame:
    """Add ``is_best``, which is true for the single highest-scoring model of each target."""
    preference = (
        f"nullif(array_position({array(map(text, _PREFERRED_MODELS))}, {model_col}), 0)"
    )
    # Round so that scores differing only by floating-point summation order are tied.
    order_by = (
        f"round({score_col}, 12) DESC NULLS LAST, {preference} NULLS LAST, {model_col}"
    )
    return summary.select(
        "*",
        *named(
            is_best=f"row_number() OVER (PARTITION BY target ORDER BY {order_by}) = 1"
        ),
    )


def pivot_scores(summary: DataFrame, model_col: str, score_col: str) -> DataFrame:
    """Pivot scores to one row per target and one column per model."""
    return (
        summary.groupBy("target")
        .pivot(model_col)
        .agg(F.first(score_col))
        .coalesce(1)
        .sortWithinPartitions("target")
    )


def build_metrics_document(summary: DataFrame, model_col: str) -> DataFrame:
    """Build one record per target with its ``best_model`` and a ``models`` map from model name to metrics."""
    metric_cols = ", ".join(
        name for name in summary.columns if name not in ("target", model_col, "is_best")
    )
    models_expr = f"map_from_entries(array_sort(collect_list(struct({model_col}, struct({metric_cols})))))"
    records = summary.groupBy("target").agg(
        *named(best_model=f"max(if(is_best, {model_col}, NULL))", models=models_expr)
    )
    return records.coalesce(1).sortWithinPartitions("target")
