"""Language identification for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each word is assumed to come from one language, whose character n-gram model gives its likelihood. A document's language
proportions are fitted by expectation-maximisation, and a language is added only if its log-likelihood gain exceeds a
penalty.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.llm.texts import (
    decode_utf8,
    nest_other_columns,
    map_rows,
    unnest_other_columns,
    utf8,
)
from heliosweep.runtime import ship_package

UNDETERMINED = "und"
# The model is broadcast and takes half a megabyte per language, so the number of languages is limited.
MAX_LANGUAGES = 500

_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_ORDER = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 1 << 16
_MIN_UNSEEN_MASS = 0.02
# Floor on the relative likelihood of a word, so that a single outlier such as a name cannot rule out a language.
_MIN_WORD_LIKELIHOOD = 1e-4
_EM_MAX_ITERATIONS = 50
_EM_TOLERANCE = 1e-3
_SEPARATOR, _MARK, _LETTER = range(3)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams: one column per language, plus a final uniform one for unknown languages."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def predict(
        self, text: str, penalty: float
    ) -> tuple[str, float, list[tuple[str, float]]]:
        chunk_scores = (
            [self._score_words(chunk) for chunk in _iter_code_points(text)]
            if self.languages
            else []
        )
        if not chunk_scores:
            return UNDETERMINED, 0.0, []
        scores, lengths = map(np.concatenate, zip(*chunk_scores))
        likelihoods = (
            np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
            + _MIN_WORD_LIKELIHOOD
        )
        weights = lengths / lengths.mean()
        shares = select_mixture(likelihoods, weights, penalty)
        known_shares = shares[:-1]
        if not known_shares.any():
            return self.languages[scores[:, :-1].sum(axis=0).argmax()], 0.0, []
        ranking = np.argsort(-known_shares, kind="stable")[
            : np.count_nonzero(known_shares)
        ]
        primary = ranking[0]
        # Estimate the confidence that the words assigned to the primary language do not belong to another one.
        log_evidence = (
            likelihoods[:, primary] * shares[primary] / (likelihoods @ shares)
        ) @ scores
        odds = np.exp(log_evidence - log_evidence.max())
        score = min(float(shares[primary] * odds[primary] / odds.sum()), 1.0)
        return (
            self.languages[primary],
            score,
            [(self.languages[i], float(known_shares[i])) for i in ranking],
        )

    def _score_words(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihoods and length. N-gram orders are averaged, as they cover the same letters."""
        char_scores = sum(
            self.log_probabilities.take(buckets, axis=0)
            for buckets in _hash_ngrams(code_points)
        )
        word_ends = np.flatnonzero(code_points == 0) + 1
        lengths = np.diff(word_ends, prepend=0)
        return (
            np.add.reduceat(char_scores, word_ends - lengths) / _MAX_NGRAM_ORDER,
            lengths,
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on n-gram counts of the full ``text`` per ``lang``, ignoring rows with no label or no letters."""
    ship_package(docs.sparkSession)
    labelled = docs.filter("lang IS NOT NULL").select("lang", utf8().alias("data"))
    labels = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    label_ids = {label: label_id for label_id, label in enumerate(labels)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for batch in batches:
            for label, data in zip(batch["lang"].to_pylist(), batch["data"]):
                for code_points in _iter_code_points(decode_utf8(data.as_py())):
                    np.add.at(
                        histograms[label_ids[label]],
                        np.concatenate(list(_hash_ngrams(code_points))),
                        1,
                    )
        for label_id, histogram in histograms.items():
            buckets = np.flatnonzero(histogram)
            yield pa.record_batch(
                {"cell": label_id * _NUM_BUCKETS + buckets, "n": histogram[buckets]}
            )

    sums = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
        .toArrow()
    )
    counts = np.bincount(
        sums[0].to_numpy(), sums[1].to_numpy(), len(labels) * _NUM_BUCKETS
    ).reshape(-1, _NUM_BUCKETS)
    trained_ids = np.flatnonzero(counts.any(axis=1))
    distributions = [
        *map(_smooth_counts, counts[trained_ids]),
        np.full(_NUM_BUCKETS, 1 / _NUM_BUCKETS),
    ]
    languages = tuple(labels[label_id] for label_id in trained_ids)
    return LanguageModel(
        languages, np.log(np.column_stack(distributions), dtype=np.float32)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 10.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row with ``lang_pred``, ``score`` and ``languages``, using only its full ``text``.

    ``languages`` lists the selected languages with their shares of the letters, sorted by descending share and then by
    name; text that resembles no trained language counts towards none of them. ``score`` is the top language's share
    times the probability that it is identified correctly. ``penalty`` is the log-likelihood gain required to add
    another language, on top of half the log of the word count. A text that is null or has no letters gets ``und``
    with score 0, as does every text if the model has no languages.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(
        docs,
        keep,
        [utf8()],
        lambda data: model_bc.value.predict(decode_utf8(data), penalty),
        _PREDICTION_SCHEMA,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep rows where the ``wanted`` languages make up at least ``min_share`` of the text, preserving all columns.

    ``wanted`` defaults to all languages in the model. Texts that are null or have no letters are dropped. A model with
    no languages cannot classify, so all remaining texts are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    matches = F.filter(
        "languages", lambda entry: entry["lang"].isin(list(wanted or model.languages))
    )
    wanted_share = F.aggregate(
        matches, F.lit(0.0), lambda acc, entry: acc + entry["share"]
    )
    predictions = identify_languages(
        nest_other_columns(docs), model, keep=["text", "others"]
    )
    return unnest_other_columns(
        predictions.filter(wanted_share >= min_share), docs.columns
    )


def select_mixture(
    likelihoods: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Forward-select columns by penalised likelihood and return their mixture proportions, zero for the others."""
    num_words, num_columns = likelihoods.shape
    full_shares, _ = fit_mixture(
        likelihoods, weights, np.full(num_columns, 1 / num_columns)
    )
    primary, *candidates = np.argsort(-full_shares, kind="stable")
    selected = [primary]
    shares = 1.0
    best_log_likelihood = weights @ np.log(likelihoods[:, primary])
    for candidate in candidates:
        if full_shares[candidate] * num_words < 0.5:
            break
        trial = [*selected, candidate]
        trial_shares, log_likelihood = fit_mixture(
            likelihoods[:, trial], weights, full_shares[trial]
        )
        if log_likelihood - best_log_likelihood > penalty + np.log(num_words) / 2:
            selected = trial
            shares = trial_shares
            best_log_likelihood = log_likelihood
    proportions = np.zeros(num_columns)
    proportions[selected] = shares
    return proportions


def fit_mixture(
    likelihoods: np.ndarray, weights: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run EM from the initial ``shares`` and return the proportions and log-likelihood. ``weights`` must average 1."""
    for _ in range(_EM_MAX_ITERATIONS):
        previous_shares = shares
        shares = (
            shares * (weights / (likelihoods @ shares) @ likelihoods) / len(weights)
        )
        if np.abs(shares - previous_shares).max() < _EM_TOLERANCE:
            break
    return shares, weights @ np.log(likelihoods @ shares)


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing, with a floor so that sample size does not dictate unseen n-gram probabilities."""
    num_types = np.count_nonzero(counts)
    total = counts.sum()
    unseen_mass = max(num_types / (num_types + total), _MIN_UNSEEN_MASS)
    return (1 - unseen_mass) * counts / total + unseen_mass / _NUM_BUCKETS


def _iter_code_points(text: str) -> Iterator[np.ndarray]:
    """Yield the lower-case code points of the words, each word terminated by 0, for each chunk containing a letter."""
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        code_points = np.frombuffer(
            (text[start : start + _CHARS_PER_CHUNK].lower() + " ").encode("utf-32-le"),
            np.uint32,
        )
        char_classes = _build_character_class_table().take(code_points)
        if char_classes.max() == _LETTER:
            in_word = char_classes != _SEPARATOR
            yield (code_points * in_word)[
                in_word | np.concatenate([[False], in_word[:-1]])
            ]


def _hash_ngrams(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each n-gram order, the hash bucket of the n-gram ending at each code point."""
    padded = np.concatenate([np.zeros(_MAX_NGRAM_ORDER - 1, np.uint32), code_points])
    hashes = np.ones(len(code_points), np.uint32)
    for start in reversed(range(_MAX_NGRAM_ORDER)):
        hashes = (
            (hashes ^ hashes >> 15) + padded[start : start + len(code_points)]
        ) * _HASH_MULTIPLIER
        yield hashes >> (32 - _BUCKET_BITS)


@cache
def _build_character_class_table() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], _SEPARATOR) for category in categories),
        np.uint8,
    )
