"""Query plans for scoring and explaining the tree models stored in ``model_trees``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heliosweep.functions.sql import explode_records, text
from heliosweep.jobs import train
from heliosweep.operators import attribution, metrics
from heliosweep.operators.saved_models import SavedModels
from heliosweep.plans.inputs import load_boosted_trees, load_clean_runs
from heliosweep.runtime import materialise
from heliosweep.schema import PARAMETERS, TARGETS
from heliosweep.sources.store import Store
from heliosweep.sources.tables import read_table


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all four targets for every clean run with each saved model family."""
    return SavedModels(read_table(spark, data_dir, "model_trees")).predict(
        _load_runs(spark, data_dir), ["run_id"]
    )


def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared, RMSE and MAE for each saved model and study."""
    models = SavedModels(read_table(spark, data_dir, "model_trees"))
    unpivot_expr = explode_records(
        {"target": text(name), "actual": name, "predicted": f"pred_{name}"}
        for name in TARGETS
    )
    predictions = models.predict(
        _load_runs(spark, data_dir), ["run_id", "study_id", *TARGETS]
    )
    unpivoted = predictions.selectExpr("study_id", "family", unpivot_expr)
    return metrics.regression_metrics(unpivoted, ["study_id", "target", "family"])


def saved_model_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise each saved model's metrics, treating studies as held-out folds, and find the best family per target."""
    summary = metrics.summarise_folds(
        saved_model_metrics(spark, data_dir), ["target", "family"]
    )
    return train.write_comparison(summary, "family", "r2_mean", Store(spark, out_dir))


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-parameter Shapley values for each clean run's predicted efficiency."""
    attributions = _load_efficiency_model(spark, data_dir).explain(
        _load_runs(spark, data_dir), ["run_id", *PARAMETERS]
    )
    return attribution.long_form(attributions, PARAMETERS)


def shapley_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the parameters by mean absolute Shapley value for each target."""
    store = Store(spark, out_dir)
    attributions = SavedModels(load_boosted_trees(spark, data_dir)).explain(
        _load_runs(spark, data_dir), ["run_id"]
    )
    importance = store.write(
        "importance", attribution.importance(attributions, PARAMETERS)
    )
    store.write(
        "importance_csv",
        attribution.ranked_for_print(importance),
        "csv",
        partition_by=["target"],
    )
    return importance


def shapley_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dependence plot data for each target's top two parameters, each coloured by the other."""
    models = SavedModels(load_boosted_trees(spark, data_dir))
    attributions = materialise(
        models.explain(_load_runs(spark, data_dir), ["run_id", *PARAMETERS])
    )
    return attribution.dependence(
        attributions,
        attribution.importance(attributions, PARAMETERS),
        PARAMETERS,
        PARAMETERS,
    )


def shapley_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Shapley interactions for efficiency to show which parameters must be tuned together."""
    return (
        _load_efficiency_model(spark, data_dir)
        .interactions(_load_runs(spark, data_dir))
        .drop("target")
    )


def approx_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate parameter importance for efficiency in each study from a sample of runs."""
    explain = partial(
        _load_efficiency_model(spark, data_dir).explain, kept=["run_id", "study_id"]
    )
    return attribution.sampled_importance(
        load_clean_runs(spark, data_dir), explain, PARAMETERS
    )


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_runs(spark, data_dir, use_all_cores=True)


def _load_efficiency_model(spark: SparkSession, data_dir: str) -> SavedModels:
    return SavedModels(load_boosted_trees(spark, data_dir).filter("target = 'pce_pct'"))
