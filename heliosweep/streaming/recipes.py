"""Streaming inference on submitted recipes (proposed device parameters)."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliosweep.functions.sql import double, named
from heliosweep.operators.joins import LookupTable
from heliosweep.operators.saved_models import SavedModels
from heliosweep.schema import TARGETS
from heliosweep.sources.store import Store
from heliosweep.streaming import sinks

SCORED_RECIPES = sinks.Output("scored_recipes")


def score_recipes(
    recipes: DataFrame,
    model_trees: DataFrame,
    clean_runs: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Score recipes and append them to ``SCORED_RECIPES``, deduplicated by ``recipe_id``.

    A recipe is flagged as promising if its predicted efficiency exceeds that of its study's best run.
    ``model_trees`` must contain a single model family.
    """
    models = SavedModels(model_trees)
    has_models = not model_trees.isEmpty()
    id_cols = ["recipe_id", "study_id"]
    prediction_cols = [f"pred_{target}" for target in TARGETS]
    best_pce = LookupTable.of(
        clean_runs.groupBy("study_id").agg(*named(study_best="max(pce_pct)")),
        ["study_id"],
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_recipes = sinks.unseen(store, SCORED_RECIPES.name, batch_df, ["recipe_id"])
        unscored = new_recipes.select(
            *id_cols, *named(dict.fromkeys(prediction_cols, double(None)))
        )
        scored = models.predict(new_recipes, id_cols) if has_models else unscored
        flagged = best_pce.attach(scored, "left", "recipe_id").select(
            *id_cols,
            *prediction_cols,
            "study_best",
            *named(is_promising="coalesce(pred_pce_pct > study_best, false)"),
        )
        SCORED_RECIPES.add(store, flagged)

    return sinks.start(recipes, process_batch, store, SCORED_RECIPES.name, interval)
