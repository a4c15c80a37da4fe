import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from heliosweep.llm import queries
from heliosweep.llm.language import (
    fit_mixture,
    identify_languages,
    filter_by_language,
    select_mixture,
    train_language_model,
)
from tests.llm.support import documents, sorted_rows, random_text, read

ALPHABETS = {"aa": "aeiklmn", "bb": "aourstv", "cc": "αεικλμν"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(seed, 300, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    rows += [(None, random_text(0, 300, "xyz")), ("dd", None), ("dd", "123")]
    return train_language_model(spark.createDataFrame(rows, "lang string, text string"))


def test_classifies_held_out_sample_documents_accurately(sample):
    labels = {row["doc_id"]: row["lang"] for row in read(sample, "documents")}
    predictions = queries.document_languages(sample.spark, sample.folder).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id]
                for row in predictions
                if row.held_out and row.lang_pred != "und"
            ]
        )
        > 0.95
    )


def test_predicts_language_proportions_for_mixed_text(model):
    text = " ".join(
        [
            random_text(10, 9_000, ALPHABETS["aa"]),
            random_text(11, 21_000, ALPHABETS["bb"]),
        ]
    )
    language, score, mixture = model.predict(text, penalty=10)
    assert language == "bb" and score == pytest.approx(0.7, abs=0.01)
    assert dict(mixture) == pytest.approx({"bb": 0.7, "aa": 0.3}, abs=0.01)


def test_penalty_excludes_language_of_single_foreign_word(model):
    text = random_text(12, 100, ALPHABETS["aa"]) + " καλμανε"
    assert [lang for lang, _ in model.predict(text, penalty=10)[2]] == ["aa"]
    assert [lang for lang, _ in model.predict(text, penalty=0)[2]] == ["aa", "cc"]


def test_expectation_maximisation_converges_to_maximum_likelihood():
    likelihoods = np.random.default_rng(0).random((400, 2)) ** [6, 3]
    _, log_likelihood = fit_mixture(likelihoods, np.ones(400), np.array([0.5, 0.5]))
    assert log_likelihood == pytest.approx(
        max(np.log(likelihoods @ [p, 1 - p]).sum() for p in np.linspace(0, 1, 1001)),
        abs=0.01,
    )


def test_word_scores_match_reference_ngram_model(spark):
    def ngrams(text: str) -> list[str]:
        return [
            f"  {text} "[end - order : end]
            for end in range(3, len(text) + 4)
            for order in (1, 2, 3)
        ]

    samples = {"aa": "abba baab abab", "bb": "cab bac ccc ab"}
    word = "abc"
    model = train_language_model(
        spark.createDataFrame(samples.items(), "lang string, text string")
    )
    expected = []
    for counts in (Counter(ngrams(text)) for text in samples.values()):
        p_unseen = len(counts) / (len(counts) + counts.total())
        probabilities = (
            (1 - p_unseen) * counts[ngram] / counts.total() + p_unseen / 2**17
            for ngram in ngrams(word)
        )
        expected.append(sum(map(math.log, probabilities)) / 3)
    [scores], _ = model._score_words(np.array([*map(ord, word), 0], np.uint32))
    assert list(scores[:2]) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(
    "shares", [(1, 0, 0, 0), (0.6, 0, 0.4, 0), (0.3, 0.3, 0.01, 0.39)]
)
def test_select_mixture_matches_exhaustive_search(shares):
    rng = np.random.default_rng(0)
    weights = np.ones(200)
    likelihoods = np.eye(4)[rng.choice(4, 200, p=shares)] + rng.uniform(
        0.01, 0.05, (200, 4)
    )

    def penalised_score(columns: tuple[int, ...]) -> float:
        log_likelihood = fit_mixture(
            likelihoods[:, columns], weights, np.full(len(columns), 1 / len(columns))
        )[1]
        return log_likelihood - len(columns) * (10 + math.log(200) / 2)

    best = max(
        (
            subset
            for size in range(1, 5)
            for subset in itertools.combinations(range(4), size)
        ),
        key=penalised_score,
    )
    assert (
        tuple(np.flatnonzero(select_mixture(likelihoods, weights, penalty=10))) == best
    )


def test_breaks_ties_alphabetically_and_handles_empty_input(spark):
    tied_model = train_language_model(
        spark.createDataFrame(
            [("zz", "same"), ("mm", "same")], "lang string, text string"
        )
    )
    assert tied_model.predict("same", penalty=10)[0] == "mm"
    assert identify_languages(documents(spark, []), tied_model).collect() == []


def test_edge_case_rows_and_unknown_script(spark, model):
    known_text = random_text(13, 50, ALPHABETS["cc"]).upper()
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 !? ́"),
            (4, random_text(14, 50, "жщыюя")),
            (None, known_text),
            (None, known_text),
        ],
    )
    actual = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    assert model.languages == tuple(ALPHABETS) and {
        actual[doc_id][1:3] for doc_id in (1, 2, 3)
    } == {("und", 0.0)}
    assert (
        actual[4].lang_pred in ALPHABETS
        and actual[4].score == 0
        and actual[None][1:3] == ("cc", 1.0)
    )
    assert sorted_rows(filter_by_language(docs, model).collect()) == sorted_rows(
        docs.filter("doc_id IS NULL").collect()
    )
    assert filter_by_language(docs, model, wanted=["aa"]).collect() == []


def test_model_without_labels_predicts_und_and_keeps_documents_with_words(spark):
    docs = documents(spark, [(1, "words"), (2, "42")]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    empty_model = train_language_model(docs)
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]
