"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliosweep.llm.quality_views import VIEWS, build_feature_views
from heliosweep.llm.scratch import ScratchDir, MaterializedTable
from heliosweep.runtime import run_concurrently, materialise

# Labelled documents are hashed into this many folds, one of which is held out to calibrate the views.
_CALIBRATION_FOLDS = 5
# Margins are clipped and rounded to bound the size of the histogram used for calibration.
_MAX_MARGIN = 12
_MARGIN_STEP = 0.25
_EXAMPLES_PER_TASK = 10_000

type Models = dict[str, LogisticRegressionModel]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    In each of ``rounds``, each view pseudo-labels the unlabelled documents it is most confident about for the other
    view. The quota grows each round by ``growth`` times the number of true labels, at most ``max_offered``, and follows
    the true class proportions. Only predictions with a probability of at least ``confidence`` qualify. Ties in margin
    are broken by a hash of the id.
    """

    rounds: int = 2
    growth: float = 0.25
    max_offered: int = 20_000
    confidence: float = 0.9
    regularisation: float = 1e-3
    iterations: int = 20


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train a classifier on ``labels`` (``doc_id`` and a 0 or 1 in ``label``) and score every row of ``docs``.

    Returns ``doc_id``, the calibrated positive-class probabilities ``content_score`` and ``metadata_score``, their
    combination ``score``, and ``keep`` (a score of at least 0.5). Texts are not truncated, a null text is treated as
    empty, and null metadata is its own category. Null labels, conflicting labels and labels with no matching document
    are ignored. Unless both classes are present, every document gets the smoothed positive rate, which is 0.5 when
    there are no labels. Duplicate rows get identical scores.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    with ScratchDir(docs.sparkSession, "quality") as scratch:
        features = build_feature_views(docs, metadata).join(
            scratch.save(consistent_labels).lookup(), "doc_id", "left"
        )
        is_train = f"label IS NOT NULL AND pmod(xxhash64(doc_id), {_CALIBRATION_FOLDS}) != 0 AS teaches"
        examples = scratch.save(
            features.selectExpr("*", is_train, "xxhash64(doc_id) AS key"),
            zeros=F.expr("count_if(teaches AND label = 0)"),
            ones=F.expr("count_if(teaches AND label = 1)"),
        )
        class_counts = [examples.measured["zeros"], examples.measured["ones"]]
        if all(class_counts):
            margins = _predict_margins(
                examples.frame,
                _co_train(examples.frame, class_counts, training, scratch),
            )
            scored = _calibrate(
                scratch.save(margins.select("doc_id", "label", "teaches", *VIEWS)).frame
            )
        else:
            scored = examples.frame.select(
                "doc_id",
                *[F.lit((class_counts[1] + 0.5) / (sum(class_counts) + 1))] * 3,
            )
        scored = scored.toDF("doc_id", "content_score", "metadata_score", "score")
        return materialise(scored.withColumn("keep", F.col("score") >= 0.5))


def _co_train(
    examples: DataFrame,
    class_counts: list[int],
    training: CoTrainingConfig,
    scratch: ScratchDir,
) -> Models:
    spark = examples.sparkSession
    total_quota = min(training.growth * sum(class_counts), training.max_offered)
    quotas = [
        max(1, round(total_quota * count / sum(class_counts))) for count in class_counts
    ]

    def fit(
        view: str, pseudo_labels: MaterializedTable | None = None
    ) -> LogisticRegressionModel:
        train_df = examples.filter("teaches").select(view, "label")
        if pseudo_labels:
            train_df = train_df.union(
                examples.select("key", view)
                .join(pseudo_labels.lookup(), "key")
                .drop("key")
            )
        n_tasks = (
            sum(class_counts) + (pseudo_labels.rows if pseudo_labels else 0)
        ) // _EXAMPLES_PER_TASK + 1
        options = {
            "regParam": training.regularisation,
            "maxIter": training.iterations,
            "standardization": False,
        }
        return LogisticRegression(featuresCol=view, family="binomial", **options).fit(
            train_df.coalesce(n_tasks)
        )

    def retrain(
        teacher: str, student: str, models: Models, round_number: int
    ) -> LogisticRegressionModel:
        unlabelled = examples.filter("label IS NULL AND doc_id IS NOT NULL").select(
            "key", teacher
        )
        margins = scratch.save(
            _predict_margins(unlabelled, {teacher: models[teacher]}).toDF(
                "key", "margin"
            )
        ).frame
        pseudo_labels = select_pseudo_labels(
            margins, [quota * round_number for quota in quotas], training.confidence
        )
        return fit(student, scratch.save(pseudo_labels))

    models = dict(
        zip(VIEWS, run_concurrently(spark, [partial(fit, view) for view in VIEWS]))
    )
    for round_number in range(1, training.rounds + 1):
        jobs = [
            partial(retrain, teacher, student, models, round_number)
            for student, teacher in zip(VIEWS, VIEWS[::-1])
        ]
        models = dict(zip(VIEWS, run_concurrently(spark, jobs)))
    return models


def select_pseudo_labels(
    margins: DataFrame, quotas: Sequence[int], confidence: float
) -> DataFrame:
    """Return ``(key, label)`` for the most confident ``(key, margin)`` predictions of each class, up to its quota."""
    min_margin = float(np.log(confidence / (1 - confidence)))
    negatives, positives = (
        margins.filter(class_margin >= min_margin)
        .orderBy(class_margin.desc(), "key")
        .limit(quota)
        .select("key", F.lit(label))
        for label, class_margin, quota in zip(
            (0.0, 1.0), (-F.col("margin"), F.col("margin")), quotas
        )
    )
    return negatives.union(positives).toDF("key", "label")


def _predict_margins(examples: DataFrame, models: Models) -> DataFrame:
    """Replace each view's feature vector with the log-odds predicted by its model."""
    for view, model in models.items():
        predictions = model.transform(
            examples, {model.probabilityCol: "", model.predictionCol: ""}
        )
        examples = predictions.withColumn(
            view, vector_to_array("rawPrediction")[1]
        ).drop("rawPrediction")
    return examples


def _calibrate(margins: DataFrame) -> DataFrame:
    """Platt-scale each view on the held-out labels, then fit a weighted blend of the two calibrated log-odds."""
    clipped = (
        F.least(F.greatest(view, F.lit(-_MAX_MARGIN)), F.lit(_MAX_MARGIN))
        for view in VIEWS
    )
    bins = [F.round(margin / _MARGIN_STEP) * _MARGIN_STEP for margin in clipped]
    histogram = (
        margins.filter("label IS NOT NULL AND NOT teaches")
        .groupBy(*bins, "label")
        .count()
        .collect()
    )
    *bin_margins, labels, counts = (
        np.array(sorted(histogram), float).reshape(-1, len(VIEWS) + 2).T
    )
    platt_params = [fit_logistic([margin], labels, counts) for margin in bin_margins]
    blend = fit_logistic(
        [
            bias + slope * margin
            for (bias, slope), margin in zip(platt_params, bin_margins)
        ],
        labels,
        counts,
    )
    calibrated = [
        bias + slope * F.col(view) for (bias, slope), view in zip(platt_params, VIEWS)
    ]
    combined = blend[0] + sum(
        weight * log_odds for weight, log_odds in zip(blend[1:], calibrated)
    )
    return margins.select("doc_id", *map(_sigmoid, [*calibrated, combined]))


def fit_logistic(
    inputs: list[np.ndarray], labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit an intercept and weights to a histogram of log-odds, regularised towards the simple average of the inputs."""
    design = np.column_stack([np.ones(len(labels)), *inputs])
    prior = np.array([0.0] + [1 / len(inputs)] * len(inputs))
    weights = np.zeros(len(prior))
    for _ in range(25):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (counts * (predicted - labels)) + weights - prior
        hessian = design.T * (counts * predicted * (1 - predicted)) @ design + np.eye(
            len(prior)
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights.tolist()


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
