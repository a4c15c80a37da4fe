import numpy as np
import pandas as pd
import pytest

from heliosweep.llm import queries
from heliosweep.llm.quality import (
    CoTrainingConfig,
    select_pseudo_labels,
    fit_logistic,
    score_quality,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read
from tests.support import to_pandas


def test_classifies_held_out_sample_documents_accurately(sample):
    scores = sample.run(queries.quality_scores)
    held_out = scores[scores.held_out].merge(pd.DataFrame(read(sample, "labels")))
    assert (
        len(scores) == len(read(sample, "documents"))
        and scores.score.between(0, 1).all()
    )
    assert (held_out.keep == held_out.quality).mean() >= 0.9


def test_co_training_propagates_labels_between_views(spark, as_if_huge):
    """Sources 2 and 3 are unlabelled, so the metadata view can only learn their quality from the content view."""
    class_texts = [random_text(0, 30, letters) for letters in ("abcdefg", "tuvwxyz")]
    rows = [(n, class_texts[n % 2], f"source {n % 4}") for n in range(800)]
    rows += [
        (None, text, None) for text in [*EDGE_CASE_TEXTS, random_text(1, 50_000)] * 2
    ]
    label_rows = [(n, n % 2) for n in range(800) if n % 4 < 2] + [
        (2, None),
        (3, 0),
        (3, 1),
        (None, 1),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    scores = to_pandas(
        score_quality(
            docs_df,
            labels_df,
            metadata=["source"],
            training=CoTrainingConfig(rounds=1, iterations=8),
        )
    )
    by_source = scores.groupby(scores.doc_id % 4).metadata_score.mean()
    assert len(scores) == docs_df.count() and scores.score.between(0, 1).all()
    assert by_source[2] < 0.1 and by_source[3] > 0.9
    assert scores.dropna().eval("keep == (doc_id % 2 == 1)").all()


def test_pseudo_labels_match_full_sort_with_ties_broken_by_key(spark):
    rng = np.random.default_rng(0)
    predictions = list(
        zip(
            rng.permutation(300).tolist(),
            rng.integers(-4, 5, 300).astype(float).tolist(),
        )
    )
    expected = []
    for label, sign, quota in ((0.0, -1, 50), (1.0, 1, 200)):
        confident = [
            (-sign * margin, key)
            for key, margin in predictions
            if 1 / (1 + np.exp(-sign * margin)) >= 0.9
        ]
        expected += [(key, label) for _, key in sorted(confident)[:quota]]
    result_df = select_pseudo_labels(
        spark.createDataFrame(predictions, "key long, margin double"), [50, 200], 0.9
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_calibration_recovers_the_true_log_odds():
    margins = np.linspace(-6, 6, 25)
    positive_counts = 1e5 / (1 + np.exp(-(0.5 * margins - 1)))
    coefficients = fit_logistic(
        [np.tile(margins, 2)],
        np.repeat([1, 0], 25),
        np.append(positive_counts, 1e5 - positive_counts),
    )
    assert coefficients == pytest.approx([-1, 0.5], abs=1e-3)


def test_falls_back_to_prior_without_both_classes(spark):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    assert {
        row.score
        for row in score_quality(
            documents(spark, enumerate(EDGE_CASE_TEXTS)), labels_df, metadata=[]
        ).collect()
    } == {0.5}
    assert score_quality(documents(spark, []), labels_df, metadata=[]).collect() == []
