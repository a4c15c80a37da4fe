"""Two disjoint feature views of a document for co-training: text content and page metadata."""

import math
import operator
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import zstandard
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.llm.texts import map_rows, utf8

VIEWS = ("content", "metadata")

_NUM_WORD_FEATURES = 1 << 14
_NUM_TRAIT_FEATURES = 1 << 12
_CHARACTER_CLASSES = {
    name: np.frombuffer(chars.encode(), np.uint8)
    for name, chars in {
        "capitals": string.ascii_uppercase,
        "digits": string.digits,
        "stops": ".,",
        "symbols": string.punctuation.replace(".", "").replace(",", ""),
        "spaces": string.whitespace,
    }.items()
}


def build_feature_views(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` with sparse ``content`` and ``metadata`` vectors from the full text and the given columns."""
    metadata_values = F.array(*(F.col(name).cast("string") for name in metadata)).cast(
        "array<string>"
    )
    schema = "words array<int>, style array<int>, page array<int>"
    df = map_rows(
        docs, ["doc_id"], [utf8(), metadata_values], _extract_hashed_features, schema
    )
    for stage in (
        HashingTF(
            inputCol="words",
            outputCol="word_set",
            numFeatures=_NUM_WORD_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="word_set", outputCol="word_vector"),
        HashingTF(
            inputCol="style", outputCol="style_vector", numFeatures=_NUM_TRAIT_FEATURES
        ),
        VectorAssembler(inputCols=["word_vector", "style_vector"], outputCol="content"),
        HashingTF(
            inputCol="page", outputCol="metadata", numFeatures=_NUM_TRAIT_FEATURES
        ),
    ):
        df = stage.transform(df)
    # VectorAssembler lists every feature in the column metadata, which would be serialised into every task and file.
    size_metadata = {"ml_attr": {"num_attrs": _NUM_WORD_FEATURES + _NUM_TRAIT_FEATURES}}
    return df.select("doc_id", *VIEWS).withMetadata("content", size_metadata)


def _extract_hashed_features(
    data: bytes, facts: list[str | None]
) -> tuple[np.ndarray, ...]:
    words = data.lower().translate(None, string.punctuation.encode()).split()
    counts = Counter(words)
    groups = (
        counts,
        map(str.encode, _style_features(data, words, counts)),
        map(str.encode, _metadata_features(data, facts)),
    )
    return tuple(
        np.fromiter(map(zlib.crc32, group), np.uint32).view(np.int32)
        for group in groups
    )


def _style_features(data: bytes, words: list[bytes], counts: Counter) -> Iterator[str]:
    """Yield features for character class ratios and word repetition."""
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    for name, byte_values in _CHARACTER_CLASSES.items():
        yield from _levels(name, 50 * histogram[byte_values].sum() / max(len(data), 1))
    n_words = max(len(words), 1)
    yield from _levels("uses of a word", (n_words / max(len(counts), 1)) ** 2)
    yield from _levels("top word", 50 * max(counts.values(), default=0) / n_words)
    yield from _levels(
        "stutter", 50 * sum(map(operator.eq, words, words[1:])) / n_words
    )
    yield from _levels("vocabulary", len(counts))


def _metadata_features(data: bytes, facts: list[str | None]) -> Iterator[str]:
    """Yield crawl-level features that need no tokenisation: provenance, size, compression ratio and line layout."""
    yield from (f"fact {index} {value!r}" for index, value in enumerate(facts))
    line_lengths = list(map(len, data.split(b"\n")))
    yield from _levels("size", len(data))
    yield from _levels("lines", len(line_lengths))
    yield from _levels("line length", len(data) / len(line_lengths))
    yield from _levels("longest line", max(line_lengths))
    compression = (len(data) / len(zstandard.compress(data, 1))) ** 4
    yield from _levels("compression", compression)
    yield from _levels(f"compression at {len(data).bit_length()}", compression)


def _levels(name: str, value: float) -> Iterator[str]:
    """Bin a value on fine, medium and coarse log scales, so that a linear model can fit non-linear effects."""
    log_value = math.log2(1 + value)
    return (f"{name} {width} {log_value // width}" for width in (0.5, 1, 2))
